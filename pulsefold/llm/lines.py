"""Line deduplication by log templates, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.common import stored

#: Stands for a field whose value changes from line to line.
FIELD = "<*>"


def spaced(line: Column) -> Column:
    """A line with one space wherever it has white space of any kind, and none at its ends."""
    return F.trim(F.regexp_replace(line, r"[\s\x1C-\x1F\x85\p{Z}]{2,}|[\s\x1C-\x1F\x85\p{Z}&&[^ ]]", " "))


def masked(line: Column) -> Column:
    """A spaced line with every token that holds a digit taken for a changing field."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(line)


def leaf(line: Column, depth: int) -> Column:
    """The line's leaf in the template tree: by number of tokens, then by its first ``depth`` tokens."""
    return F.xxhash64(F.size(F.split(line, " ")), F.substring_index(line, " ", depth))


def _lines(docs: DataFrame, depth: int, least_words: int) -> DataFrame:
    """Lines that aren't empty, word for word (``own``) and masked (``line``); those of under ``least_words`` words have no leaf."""
    exploded = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "own")).withColumn("own", spaced(F.col("own"))).where("own <> ''")
    counted = exploded.withColumn("words", F.size(F.split("own", " "))).withColumn("line", masked(F.col("own")))
    return counted.withColumn("leaf", F.when(F.col("words") >= least_words, leaf(F.col("line"), depth)))


def repeated_lines(lines: DataFrame, least_docs: int, long_words: int) -> DataFrame:
    """Lines (id, at) that an earlier document has word for word.

    ``lines`` has id, at, words and a hash of the line.  A line of ``long_words``
    words hardly recurs by chance, so two documents are enough; a shorter one
    must be in ``least_docs``.
    """
    least = F.when(F.col("words") >= long_words, F.least(F.lit(2), F.lit(least_docs))).otherwise(least_docs)
    per_line = lines.select("hash", "words", "id").distinct().groupBy("hash", "words").agg(F.count("*").alias("docs"), F.min("id").alias("first"))
    repeated = stored(per_line.where(F.col("docs") >= least).select("hash", "first"), "repeated-lines")
    return lines.join(repeated, "hash").where(~F.col("id").eqNullSafe(F.col("first"))).select("id", "at")


def templates(variants: DataFrame, least_docs: int, agreement: float) -> DataFrame:
    """Distinct masked lines (leaf, key) with the template that they belong to.

    ``variants`` has leaf, key, line and the number of docs.  In a group of lines,
    at first a leaf, a position is constant if most lines agree on its token, and a
    changing field otherwise; lines that agree with the constants in a share
    ``agreement`` of all positions belong to the group's template.  Each other line
    is grouped anew with those that share the commonest of its other tokens.  At
    most half of a group has such a token, so a few rounds are enough for any leaf.
    A masked line that recurs is a template too.
    """
    found = variants.where(F.col("docs") >= least_docs).select("leaf", "key", F.col("key").alias("template"))
    rest = variants.withColumn("group", F.col("leaf"))
    while True:
        sizes = rest.groupBy("group").agg(F.sum("docs").alias("all"), F.count("*").alias("lines"))
        groups = stored(sizes.where((F.col("lines") > 1) & (F.col("all") >= least_docs)).select("group", "all"), "line-groups")
        if groups.isEmpty():
            return found
        rest = stored(rest.join(groups, "group"), "grouped-lines")
        tokens = rest.select("group", "key", "docs", "all", F.posexplode(F.split("line", " ")).alias("position", "token"))
        votes = tokens.groupBy("group", "position", "token").agg(F.sum("docs").alias("votes"), (2 * F.sum("docs") > F.max("all")).alias("constant"))
        common = stored(votes.where(F.col("constant") | (F.col("votes") >= least_docs)), "common-tokens")
        telling = F.max(F.when(~F.col("constant"), F.struct("votes", "position", "token"))).alias("telling")
        read = tokens.select("group", "key", "position", "token").join(common, ["group", "position", "token"]).groupBy("group", "key").agg(F.count_if("constant").alias("same"), telling)
        judged = stored(rest.join(read, ["group", "key"]).withColumn("member", F.col("same") >= agreement * F.size(F.split("line", " "))), "judged-lines")
        settled = stored(judged.where("member").groupBy("group").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("group", F.lit(True).alias("settled")), "settled-groups")
        found = found.union(judged.where("member").join(settled, "group").select("leaf", "key", F.col("group").alias("template")))
        others = judged.join(settled, "group", "left").where("telling IS NOT NULL AND NOT (member AND settled IS NOT NULL)")
        rest = others.select("leaf", "key", "line", "docs", F.xxhash64("group", "telling.position", "telling.token").alias("group"))


def recurring_lines(docs: DataFrame, least_docs: int, depth: int, agreement: float, least_words: int, long_words: int) -> DataFrame:
    """Lines (id, at) that recur word for word or by their template, but for those in the first document.

    Lines are cut and masked once, and written.  Only leaves with lines from enough
    documents are searched for templates.  What
    is known of leaves and lines is written before it is joined back: then Spark can
    split the join where one leaf or line holds much of the collection.
    """
    tree = _lines(docs, depth, least_words)
    masked_line = F.when(F.col("leaf").isNotNull(), F.col("line")).alias("line")
    lines = stored(tree.select("id", "at", "words", "leaf", F.xxhash64("own").alias("hash"), F.xxhash64("line").alias("key"), masked_line), "lines")
    busy = stored(lines.where("leaf IS NOT NULL").select("leaf", "id").distinct().groupBy("leaf").count().where(F.col("count") >= least_docs).select("leaf"), "busy-leaves")
    found = lines.join(busy, "leaf", "left_semi").select("id", "at", "leaf", "line", "key")
    per_line = found.select("leaf", "key", "id").distinct().groupBy("leaf", "key").agg(F.count("*").alias("docs"))
    variants = stored(per_line.join(found.select("leaf", "key", "line").distinct(), ["leaf", "key"]), "template-variants")

    members = stored(templates(variants, least_docs, agreement), "template-members")
    tagged = stored(found.join(members, ["leaf", "key"]).select("id", "at", "template"), "tagged-lines")
    per_template = tagged.select("template", "id").distinct().groupBy("template").agg(F.count("*").alias("docs"), F.min("id").alias("first"))
    recurring = stored(per_template.where(F.col("docs") >= least_docs).select("template", "first"), "recurring-templates")
    general = tagged.join(recurring, "template").where(~F.col("id").eqNullSafe(F.col("first"))).select("id", "at")
    return general.union(repeated_lines(lines, least_docs, long_words))


def drop_recurring_lines(docs: DataFrame, least_docs: int = 5, depth: int = 3, agreement: float = 0.8, least_words: int = 3, long_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose template recurs in ``least_docs`` documents or more.

    A line of ``long_words`` words or more goes as soon as two documents have it word for word.
    The first document (by id) that has a template keeps its lines, so no text is
    lost altogether.  Lines of under ``least_words`` words have no template: they go
    only if ``least_docs`` documents have them word for word.  Empty lines and null
    texts stay.  All columns come back, with the text changed; a document that
    loses every line has an empty text.  Rows that share an id are one document:
    a line number dropped for one is dropped for all.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dropped = recurring_lines(own, least_docs, depth, agreement, least_words, long_words).groupBy("id").agg(F.collect_set("at").alias("__dropped")).withColumnRenamed("id", "__id")
    joined = docs.join(dropped.hint("shuffle_hash"), docs[id_col].eqNullSafe(F.col("__id")), "left")
    cut = joined.select(*(docs[c] for c in docs.columns), "__dropped", F.when(F.col("__dropped").isNotNull(), F.split(docs[text_col], "\n")).alias("__lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    left = F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n")
    text = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(left)
    return cut.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns))
