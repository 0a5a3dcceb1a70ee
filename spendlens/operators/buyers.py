"""CRM contacts that are the same buyer, and what a new buyer costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.text import unicode_strip
from spendlens.operators.attribution import status_columns
from spendlens.operators.components import linked_groups
from spendlens.operators.marts import not_deleted

#: Phones are equal when so many last digits are: country codes and trunk prefixes are written in many ways.
PHONE_DIGITS = 10


def contact_marks(contacts: DataFrame) -> DataFrame:
    """(contacts_id, mark) for each usable phone and email of a contact, in a form that is equal for equal ones."""
    digits = F.transform(F.split("contacts_buy_phones", ","), lambda x: F.regexp_replace(x, "[^0-9]", ""))
    phones = F.transform(F.filter(digits, lambda x: F.length(x) >= PHONE_DIGITS), lambda x: F.substring(x, -PHONE_DIGITS, PHONE_DIGITS))
    email = F.lower(unicode_strip("contacts_buy_emails"))
    emails = F.when(email.contains("@"), F.array(email))
    none = F.array().cast("array<string>")
    marks = F.concat(F.coalesce(phones, none), F.coalesce(emails, none))
    return contacts.select("contacts_id", F.explode(marks).alias("mark")).distinct()


def resolve_buyers(contacts: DataFrame, lead_store: DataFrame) -> DataFrame:
    """Each contact's buyer: the least contacts_id it shares phones or emails with, over any number of steps.

    Also counts the buyer's contacts and stored leads. Contacts of one mark are all
    linked with the least of them, so a phone that very many share gives one link
    for each, not one for each two.
    """
    marks = contact_marks(contacts)
    least = marks.groupBy("mark").agg(F.min("contacts_id").alias("b"))
    groups = linked_groups(marks.join(least, "mark").select(F.col("contacts_id").alias("a"), "b"))
    ids = contacts.select("contacts_id").distinct()
    buyers = ids.join(groups, ids["contacts_id"] == groups["member"], "left").select("contacts_id", F.coalesce("least", "contacts_id").alias("buyer_id"))
    leads = lead_store.groupBy("contacts_id").agg(F.count("*").alias("leads"))
    totals = buyers.join(leads, "contacts_id", "left").groupBy("buyer_id").agg(F.count("*").alias("contacts"), F.coalesce(F.sum("leads"), F.lit(0)).alias("leads"))
    return buyers.join(totals, "buyer_id").select("contacts_id", "buyer_id", "contacts", "leads")


def first_leads(lead_store: DataFrame, buyers: DataFrame) -> DataFrame:
    """(buy_id) of each buyer's earliest lead that is not deleted; `buyers` as `resolve_buyers` returns them.

    A contact that `buyers` lacks is a buyer, and so is each lead without a contact.
    Leads are reduced to one for each contact before they meet the buyers.
    """
    leads = lead_store.where("created_at is not null").select(F.col("estate_buy_id").alias("buy_id"), "contacts_id", "created_at", *status_columns())
    leads = not_deleted(leads)
    of_contact = leads.where("contacts_id is not null").groupBy("contacts_id").agg(F.min(F.struct("created_at", "buy_id")).alias("first"))
    joined = of_contact.join(buyers.select("contacts_id", "buyer_id"), "contacts_id", "left")
    of_buyer = joined.groupBy(F.coalesce("buyer_id", "contacts_id").alias("buyer")).agg(F.min("first").alias("first"))
    return of_buyer.select("first.buy_id").union(leads.where("contacts_id is null").select("buy_id"))


def acquisition_cost(matched: DataFrame, first: DataFrame, campaign_facts: DataFrame) -> DataFrame:
    """Leads, new buyers, spend and VAT-inclusive spend for each new buyer, by month, cabinet and campaign.

    `first` are the `first_leads` of all leads, from ads or not: a buyer who first
    came without an ad is new to no campaign.
    """
    keys = ["cabinet_id", "campaign_id"]
    new = F.coalesce("is_first", F.lit(0)).alias("new_buyers")
    leads = not_deleted(matched).join(first.withColumn("is_first", F.lit(1)), "buy_id", "left")
    leads = leads.select(F.trunc("lead_date", "month").alias("month"), *keys, F.lit(1).alias("leads"), new)
    spend = campaign_facts.select(F.trunc("date", "month").alias("month"), *keys, "cost")
    totals = leads.unionByName(spend, allowMissingColumns=True).groupBy("month", *keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("leads", "new_buyers")),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(rules.MONEY).alias("cost"),
    )
    with_vat = F.col("cost").cast("double") * float(rules.VAT_FACTOR)
    return totals.withColumn("cost_per_new_buyer", F.try_divide(with_vat, F.col("new_buyers").cast("double")))
