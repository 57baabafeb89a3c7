"""Claims that were probably sent again with a slip, which the exact repeat check cannot see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.operators.components import connected_components
from rxclaims.operators.numbering import rows_in_repeated_groups
from rxclaims.session import checkpoint_root

SAME = ["pharmacy_id", "drug_name", "paid_amount"]
FILL = ["member_id", "ndc_code", "dispensing_date"]


def _in_company(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The different rows that share ``keys`` with another row, and perhaps a few more, as a hash stands for
    the keys. They are saved, because several steps read them: so all claims are only moved here."""
    checkpoint_root(rows.sparkSession)
    shared = rows_in_repeated_groups(rows.withColumn("keys", F.xxhash64(*keys)), ["keys"])
    return shared.drop("keys").distinct().checkpoint()


def _linked(rows: DataFrame, keys: list[str], side: str) -> DataFrame:
    """Links ``a, b`` between the claims of every group of ``keys`` that holds two different values of
    ``side``. Whatever differs in a group is alike, so all its claims belong together, and a link of each
    to the smallest is enough: no group is held in one task, and no pairs are formed."""
    groups = rows.groupBy(keys).agg(F.min("claim_id").alias("b"), F.max("claim_id").alias("last"), F.min(side).alias("low"), F.max(side).alias("high"))
    return rows.join(groups.where("low < high and b < last").select(*keys, "b"), keys).select(F.col("claim_id").alias("a"), "b")


def _one_day_apart(rows: DataFrame) -> DataFrame:
    """Each date meets its neighbour in a group of the later day: ``late`` tells the two apart."""
    days = F.array(*(F.struct(F.date_add("dispensing_date", n).alias("until"), F.lit(1 - n).alias("late")) for n in (0, 1)))
    return rows.dropna(subset=FILL).select("claim_id", *SAME, "member_id", "ndc_code", F.inline(days))


def _slips(member: Column) -> Column:
    """What one slip can turn a member ID into, as groups ``form`` whose different ``kind`` values are alike.

    One group holds all IDs that differ in one place, one those that become an ID by losing a character
    beside that ID itself, and one an ID beside the same with two neighbours swapped.
    """
    n = F.length(member)
    form = lambda place, rest, kind: F.struct(place.cast("string").alias("place"), rest.alias("rest"), kind.alias("kind"))
    before = lambda i: F.substring(member, F.lit(1), i - 1)
    after = lambda i: F.substring(member, i + 1, n)
    places = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: i <= n)
    replaced = F.transform(places, lambda i: form(i, F.concat(before(i), after(i)), member))
    shorter = F.transform(places, lambda i: form(F.lit("-"), F.concat(before(i), after(i)), F.lit("longer")))
    pair = lambda i: F.array(F.substring(member, i, F.lit(1)), F.substring(member, i + 1, F.lit(1)))
    swapped = F.transform(
        F.filter(places, lambda i: i < n),
        lambda i: form(F.concat(F.lit("x"), i), F.concat(before(i), F.array_join(F.array_sort(pair(i)), ""), after(i + 1)), member),
    )
    return F.concat(replaced, F.array_distinct(shorter), F.array(form(F.lit("-"), member, F.lit("itself"))), swapped)


def likely_repeat_claims(claims: DataFrame) -> DataFrame:
    """One row per claim that is alike another in all but one slip, with the smallest claim ID of its group.

    Pharmacy, drug name and amount must agree, and two of member, drug code and dispensing date; the
    third may differ by a slip. Slips of a member ID are only looked for where claims agree in all else.
    Either way two claims share the member, or the drug code and the date, so the search begins with
    the few that share either with another row.
    """
    rows = claims.select("claim_id", *SAME, *FILL).dropna(subset=["claim_id", *SAME])
    of_member = _in_company(rows.dropna(subset=["member_id"]), [*SAME, "member_id"])
    known = of_member.dropna(subset=["dispensing_date"])
    codes = known.withColumn("code", F.coalesce(F.concat(F.lit("="), "ndc_code"), F.lit("")))
    fill = [*SAME, "ndc_code", "dispensing_date"]
    whole = _in_company(rows.dropna(subset=FILL), fill)
    several = whole.groupBy(fill).agg(F.min("member_id").alias("low"), F.max("member_id").alias("high")).where("low < high").select(fill)
    members = whole.join(several, fill, "left_semi").select("claim_id", *fill, F.inline(_slips(F.col("member_id"))))
    links = (
        _linked(codes, [*SAME, "member_id", "dispensing_date"], "code")
        .union(_linked(_one_day_apart(of_member), [*SAME, "member_id", "ndc_code", "until"], "late"))
        .union(_linked(members, [*fill, "place", "rest"], "kind"))
    )
    return connected_components(links).select(F.col("node").alias("claim_id"), F.col("component").alias("group_claim_id"))
