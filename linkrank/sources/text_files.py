"""Line-oriented text formats: adjacency lines, rank-state lines, count files, reports.

Readers parse raw lines with built-in string functions. Writers build one
line per row and write it with Spark's text source; single-file results are
sorted in parallel first and then written by one task that only streams the
already-sorted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import is_blank, strip_controls, float_text
from linkrank.session import cut_lineage, shuffle_partitions

# A number as rank-state lines print it: optional sign, digits with an
# optional fraction, optional exponent (1.0E-4), or Infinity, -Infinity, NaN.
RANK_NUMBER_RE = r"\A([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|-?Infinity|NaN)\z"
# A count file line: "N=" and decimal digits.
COUNT_LINE_RE = r"\AN=[0-9]+\z"


def _pieces(rest: Column) -> Column:
    """Tab-separated pieces, each stripped, empty ones dropped; [] when ``rest`` is null."""
    parts = F.transform(F.split(rest, "\t"), lambda p: strip_controls(p))
    return F.coalesce(F.filter(parts, lambda p: p != ""), F.array().cast("array<string>"))


def after_first_tab(line: Column) -> Column:
    """Text after the first tab; null when the line has no tab."""
    at = F.instr(line, "\t")
    return F.when(at > 0, F.substring(line, at + 1, 2**31 - 1))


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adjacency lines ``title<TAB>link<TAB>...`` into ``title`` and ``links``.

    Blank lines give no row. The title is the text before the first tab, not
    trimmed (the whole line when there is no tab); links are stripped, empty
    ones dropped, order and repeats kept. Other columns are kept.
    """
    col = F.col(line)
    return (
        lines.where(~is_blank(col))
        .withColumn("title", F.substring_index(col, "\t", 1))
        .withColumn("links", _pieces(after_first_tab(col)))
        .drop(line)
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency text files into (title, links)."""
    return parse_adjacency(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_rank_state(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rank-state lines ``title<TAB>rank<TAB>link...`` into title, rank (double) and links.

    Lines without a tab, or whose second field is not a number, give no row.
    """
    col = F.col(line)
    rest = after_first_tab(col)
    field = F.substring_index(rest, "\t", 1)
    after_rank = after_first_tab(rest)
    return (
        lines.where(rest.isNotNull() & F.regexp_like(field, F.lit(RANK_NUMBER_RE)))
        .withColumn("title", F.substring_index(col, "\t", 1))
        .withColumn("rank", field.try_cast("double"))
        .withColumn("links", _pieces(after_rank))
        .drop(line)
    )


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Rank-state text files into (title, rank, links)."""
    return parse_rank_state(spark.read.text(path).withColumnRenamed("value", "line"))


def count_value(line: Column) -> Column:
    """The count of an ``N=<digits>`` line as a bigint; null for any other line."""
    return F.when(F.regexp_like(line, F.lit(COUNT_LINE_RE)), F.substring(line, 3, 2**31 - 1).try_cast("long"))


def count_line(n: Column) -> Column:
    return F.concat(F.lit("N="), n.cast("string"))


_BREAKS_RE = r"[\t\n\r]"
# Folder beside written lines for the rows whose names would break the format. Readers of the lines pass over it.
UNWRITABLE = "_unwritable"


def breaks_lines(title: Column, links: Column | None = None) -> Column:
    """True when the title or a link holds a tab or line break, so a line of them would read back as others."""
    bad = F.coalesce(F.regexp_like(title, F.lit(_BREAKS_RE)), F.lit(False))
    if links is not None:
        bad = bad | F.coalesce(F.exists(links, lambda x: F.regexp_like(x, F.lit(_BREAKS_RE))), F.lit(False))
    return bad


def _checked(text: Column, bad: Column, strict: bool) -> Column:
    """``text``; where it would break the line format an error, or null when not ``strict``."""
    broken = F.raise_error(F.lit("a title or link holds a tab or line break")) if strict else F.lit(None)
    return F.when(bad, broken).otherwise(text)


def adjacency_line(title: Column, links: Column, strict: bool = True) -> Column:
    """``title<TAB>link<TAB>...``; a lone trailing tab for an empty list."""
    return _checked(F.concat(title, F.lit("\t"), F.array_join(links, "\t")), breaks_lines(title, links), strict)


def rank_state_line(title: Column, rank: Column, links: Column, strict: bool = True) -> Column:
    """``title<TAB>rank<TAB>link...``; reading the rank back gives the same double."""
    line = F.concat(title, F.lit("\t"), rank.cast("double").cast("string"), F.lit("\t"), F.array_join(links, "\t"))
    return _checked(line, breaks_lines(title, links), strict)


def report_line(title: Column, rank: Column, strict: bool = True) -> Column:
    return _checked(F.concat(title, F.lit("\t"), float_text(rank)), breaks_lines(title), strict)


def write_lines(lines: DataFrame, path: str, line: str = "line", partition_by: Sequence[str] = ()) -> None:
    """Write one text line per row as part files, none for a null line; refuses an existing folder."""
    kept = lines.select(*partition_by, F.col(line).alias("value")).where(F.col("value").isNotNull())
    writer = kept.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def set_aside(rows: DataFrame, path: str) -> None:
    """Save ``rows``, which no line can hold, as a table in the folder of lines ``path``; nothing when there are none."""
    if not rows.isEmpty():
        rows.write.mode("errorifexists").parquet(f"{path}/{UNWRITABLE}")


def write_single_file(lines: DataFrame, order: Sequence[Column], folder: str, name: str,
                      line: str = "line") -> str:
    """Write ``lines`` sorted by ``order`` as the one file ``folder/name``.

    The sort runs range-partitioned in parallel and is materialised; one task
    then streams the sorted ranges into a single part file, which is moved to
    its final name. With no ``order`` the rows are written as they come.
    Sorted rows with a null line go to the table ``folder/_unwritable/name``.
    Returns the file path.
    """
    spark = lines.sparkSession
    if order:
        ranged = lines.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
        others = F.struct(*[c for c in lines.columns if c != line])
        saved = cut_lineage(ranged.select(F.col(line).alias("value"), F.when(F.col(line).isNull(), others).alias("row")))
        sorted_lines = saved.where(F.col("value").isNotNull()).select("value")
        unwritable = saved.where(F.col("value").isNull()).select("row.*")
        if not unwritable.isEmpty():
            unwritable.write.mode("errorifexists").parquet(f"{folder}/{UNWRITABLE}/{name}")
    else:
        sorted_lines = lines.select(F.col(line).alias("value"))
    staging = f"{folder}/_staging_{name}"
    sorted_lines.coalesce(1).write.mode("errorifexists").text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target).close()
    fs.delete(staging_path, True)
    return f"{folder}/{name}"


def write_adjacency(adjacency: DataFrame, path: str, title: str = "title", links: str = "links",
                    partition_by: Sequence[str] = (), strict: bool = True) -> None:
    """Write ``(title, links)`` rows as adjacency lines; an empty list keeps its trailing tab.

    A tab or line break in a name is an error. When not ``strict``, such rows go to the table ``path/_unwritable``.
    """
    lines = adjacency.select(*partition_by, adjacency_line(F.col(title), F.col(links), strict).alias("line"))
    write_lines(lines, path, partition_by=partition_by)
    if not strict:
        set_aside(adjacency.where(breaks_lines(F.col(title), F.col(links))), path)


def write_rank_state(state: DataFrame, path: str, partition_by: Sequence[str] = (), strict: bool = True) -> None:
    """Write ``(title, rank, links)`` rows as rank-state lines; the ranks read back unchanged.

    Names with a tab or line break are treated as in ``write_adjacency``.
    """
    line = rank_state_line(F.col("title"), F.col("rank"), F.col("links"), strict)
    write_lines(state.select(*partition_by, line.alias("line")), path, partition_by=partition_by)
    if not strict:
        set_aside(state.where(breaks_lines(F.col("title"), F.col("links"))), path)
