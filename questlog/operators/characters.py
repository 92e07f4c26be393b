"""One name for every character, however its name was misheard.

Two spellings belong together when their forms (letters and digits, lower-cased) are
equal or one edit apart. Such forms are found by what is left when one character is
taken out, so forms are never compared pair by pair: those that leave the same rest at
the same place differ in that character alone, and a form that is itself the rest of
another lacks one character of it. Each shared rest links its forms to a single one,
and connected components carry the links over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.operators.components import components
from questlog.session import materialize

#: Forms with fewer code points are too short to tell a misspelling from another name.
SHORTEST_MISSPELT = 5


def name_form(name: str) -> F.Column:
    """The letters and digits of a name, lower-cased; accents stay."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def one_edit_links(forms: DataFrame) -> DataFrame:
    """Links ``node, hub`` that connect all forms of a campaign one edit apart.

    ``forms`` has a row per distinct ``campaign`` and ``form``, with a bigint ``node``. At
    most one row per code point and kind of edit is shuffled, holding a digest of the rest.
    """
    form, size = F.col("form"), F.length("form")

    def without(i: F.Column) -> F.Column:
        rest = F.concat(form.substr(F.lit(1), i), form.substr(i + 2, size))
        return F.struct(i.alias("cut"), F.sha2(rest, 256).alias("rest"))

    # A cut behind the last character leaves the form whole.
    cuts = forms.filter(size >= SHORTEST_MISSPELT).select(
        "node", "campaign", (F.length("form")).alias("size"), F.inline(F.transform(F.sequence(F.lit(0), size), without))
    )
    whole = F.col("cut") == F.col("size")
    # Place -1 holds rests wherever they were cut, to be met by the form that equals them.
    places = F.when(whole, F.array(F.lit(-1))).otherwise(F.array(F.lit(-1), F.col("cut")))
    placed = cuts.select("node", "campaign", "rest", whole.alias("whole"), F.explode(places).alias("place"))
    # Few forms share a rest: one for each place and letter of the alphabet at most.
    alike = Window.partitionBy("campaign", "place", "rest")
    equal = F.max(F.when(F.col("whole"), F.col("node"))).over(alike)
    hub = F.when(F.col("place") < 0, equal).otherwise(F.min("node").over(alike))
    return placed.select("node", hub.alias("hub")).filter("node <> hub").distinct()


def character_name_merge(served: DataFrame) -> DataFrame:
    """Served documents that name a character, with the ``name`` its spellings share.

    Names are merged within a campaign (null is one). ``name`` is the group's spelling
    with the most documents, the first in code point order among equals. Documents
    whose character is null or has no letter or digit are left out.
    """
    named = served.withColumn("form", name_form("character")).filter("form <> ''")
    spelled = materialize(named.groupBy("campaign", "form", "character").agg(F.count(F.lit(1)).alias("n")), "spellings")
    forms = spelled.select("campaign", "form").distinct().withColumn("node", F.monotonically_increasing_id())
    forms = materialize(forms, "name-forms")
    groups = components(one_edit_links(forms))
    grouped = forms.join(groups, "node", "left").select(
        F.col("campaign").alias("_campaign"), F.col("form").alias("_form"), F.coalesce("component", "node").alias("_group")
    )
    spelled = spelled.join(grouped, F.col("campaign").eqNullSafe(F.col("_campaign")) & (F.col("form") == F.col("_form")))
    best = spelled.groupBy("_group").agg(F.min_by("character", F.struct(-F.col("n"), F.col("character"))).alias("name"))
    # Written, so that its size is known when the documents are joined.
    names = materialize(grouped.join(best, "_group").drop("_group"), "character-names")
    found = named.join(names, F.col("campaign").eqNullSafe(F.col("_campaign")) & (F.col("form") == F.col("_form")))
    return found.select("partition", "offset", "campaign", "character", "name")


# Reference SQL (DuckDB, tables registered as views by name) ---------------------


def _merged_names_sql() -> str:
    from questlog.sources.topic import SERVED_DOCUMENTS_SQL

    def cut(form: str) -> str:
        return f"list_transform(range(1, length({form}) + 1), lambda i: {form}[:i - 1] || {form}[i + 1:])"

    return f"""
WITH RECURSIVE named AS (
  SELECT "partition", "offset", campaign, "character",
         regexp_replace(lower("character"), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS form
  FROM ({SERVED_DOCUMENTS_SQL}) WHERE "character" IS NOT NULL
), forms AS (
  SELECT campaign, form, row_number() OVER () AS node, {cut('form')} AS cuts
  FROM (SELECT DISTINCT campaign, form FROM named WHERE form <> '')
), links AS (
  SELECT a.node, b.node AS other FROM forms a JOIN forms b ON a.campaign IS NOT DISTINCT FROM b.campaign
  WHERE a.node = b.node OR length(a.form) >= {SHORTEST_MISSPELT} AND length(b.form) >= {SHORTEST_MISSPELT} AND (
    list_contains(a.cuts, b.form) OR list_contains(b.cuts, a.form) OR length(a.form) = length(b.form)
    AND len(list_filter(list_zip(a.cuts, b.cuts), lambda pair: pair[1] = pair[2])) > 0)
), reached AS (
  SELECT node, other FROM links
  UNION SELECT r.node, l.other FROM reached r JOIN links l ON r.other = l.node
), grouped AS (
  SELECT campaign, form, least FROM forms JOIN (SELECT node, min(other) AS least FROM reached GROUP BY node) USING (node)
), documents AS (
  SELECT n.*, g.least FROM named n JOIN grouped g ON n.campaign IS NOT DISTINCT FROM g.campaign AND n.form = g.form
), names AS (
  SELECT least, "character" AS name FROM documents GROUP BY least, "character"
  QUALIFY row_number() OVER (PARTITION BY least ORDER BY count(*) DESC, "character") = 1
)
SELECT "partition", "offset", campaign, "character", name FROM documents JOIN names USING (least)"""


# Documents that name a character with the spelling its group shares, forms compared pair by pair.
MERGED_NAMES_SQL = _merged_names_sql()
