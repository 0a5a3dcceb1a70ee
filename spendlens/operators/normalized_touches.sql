-- Normalised UTM fields and pipe-joined search text of every stored touch.
SELECT
    id,
    estate_buy_id,
    date_added,
    updated_at,
    lower(trim(replace(coalesce(utm_source, ''), 'ё', 'е'), ' ')) AS source_norm,
    lower(trim(replace(coalesce(utm_medium, ''), 'ё', 'е'), ' ')) AS medium_norm,
    lower(trim(replace(coalesce(utm_campaign, ''), 'ё', 'е'), ' ')) AS campaign_norm,
    lower(trim(replace(coalesce(utm_content, ''), 'ё', 'е'), ' ')) AS content_norm,
    lower(trim(replace(coalesce(utm_term, ''), 'ё', 'е'), ' ')) AS term_norm,
    lower(replace(
        coalesce(channel_type, '') || '|' || coalesce(channel_name, '') || '|' || coalesce(channel_medium, '')
        || '|' || coalesce(utm_source, '') || '|' || coalesce(utm_medium, '') || '|' || coalesce(utm_campaign, '')
        || '|' || coalesce(utm_content, '') || '|' || coalesce(utm_term, '') || '|' || coalesce(utm_keyword, '')
        || '|' || coalesce(utm_campaign_id, '') || '|' || coalesce(utm_ad_id, '') || '|' || coalesce(utm_phrase_id, ''),
        'ё', 'е')) AS search_text
FROM touch_store
