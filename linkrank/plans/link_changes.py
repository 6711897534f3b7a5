"""How links changed over the exported versions of their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import timestamp
from linkrank.operators.ordering import with_next
from linkrank.plans.dump import mentions, page_records
from linkrank.session import cut_lineage


def link_history(spark: SparkSession, tables: str) -> DataFrame:
    """When each link was added to its page and when it was removed again; red links included.

    The versions of a page are its records with a timestamp, in the order of those; of equal ones the greatest record
    id counts. Only the turns of a link are kept: the versions that list it first and those that no longer do. They
    alternate, so a link's removal is the turn after its addition. No page's versions and no link's turns have to fit
    one task. Columns: title, target, added, removed (null while the newest version lists the link).
    """
    table = cut_lineage(mentions(page_records(spark, tables), {"version": timestamp(F.col("record"))}))
    stamped = table.where("k = 0 AND version IS NOT NULL").groupBy("title", "version").agg(F.max("record_id").alias("record_id"))
    versions = with_next(stamped, "version", "version", "following", ("title",))
    links = table.where("target <> title").select("record_id", "target").join(versions, "record_id")
    # A link is listed at its own version and may end at the next; where it goes on, both stand at one time.
    marks = F.explode(F.array(F.struct(F.col("version").alias("time"), F.lit(True).alias("listed")), F.struct(F.col("following").alias("time"), F.lit(False).alias("listed"))))
    turns = links.select("title", "target", marks.alias("m")).select("title", "target", "m.*").where("time IS NOT NULL").groupBy("title", "target", "time").agg(
        F.bool_or("listed").alias("listed"), F.bool_and("listed").alias("added")).where("added OR NOT listed")
    return with_next(turns.drop("listed"), "time", "time", "removed", ("title", "target")).where("added").select(
        "title", "target", F.col("time").alias("added"), "removed")
