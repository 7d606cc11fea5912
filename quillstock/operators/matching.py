"""Matching free-text order-line descriptions to catalog items.

The staged rule, first applicable stage wins:

1. Null or empty text (after trimming Unicode white space and lower-casing)
   matches nothing.
2. ``exact``: the text equals a lower-cased catalog name.
3. The text's white-space tokens minus the generic tokens; if none are left,
   nothing matches.
4. ``contains``: the text is a substring of a name or a name is a substring of
   the text, with no word boundaries; the lowest catalog position wins.
5. ``tokens``: the name sharing the most distinct non-generic tokens wins,
   only if that count is positive and no other name reaches it.

All stages run once per distinct normalised description, never per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstock.functions.text import norm_key, split_ws
from quillstock.session import materialize

# Words too common in paper product names to identify an item.
GENERIC_TOKENS = ("a", "an", "and", "for", "of", "paper", "sheet", "sheets", "size", "sized", "the")


def _catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select("item_pos", "item_name", F.lower("item_name").alias("ln"))


def _tokens(text_col: str, stop_tokens) -> F.Column:
    return F.array_except(F.array_distinct(split_ws(F.col(text_col))), F.array(*[F.lit(t) for t in stop_tokens]))


# Names and texts are compared in full only where this many first characters agree.
HEAD = 8


def _pieces(texts: DataFrame, column: str, needles: DataFrame, head_lengths: F.Column) -> DataFrame:
    """``texts`` with each ``piece`` of ``column`` that starts like one of ``needles`` (needle) and is as long.

    ``head_lengths`` lists the lengths, up to ``HEAD``, that the starts of needles may have.
    """
    heads = needles.groupBy(F.substring("needle", 1, HEAD).alias("head")).agg(
        F.collect_set(F.length("needle")).alias("lengths")
    )
    starts = (
        texts.select("*", F.explode(head_lengths).alias("n"))
        .filter(F.col("n") <= F.length(column))
        .select("*", F.explode(F.sequence(F.lit(1), F.length(column) - F.col("n") + 1)).alias("i"))
        .select(*texts.columns, "i", F.substring(column, F.col("i"), F.col("n")).alias("head"))
    )
    # The starts are many times as many as their texts, which no estimate of their size shows: never broadcast them.
    return (
        starts.join(heads.hint("shuffle_hash"), "head")
        .select(*texts.columns, "i", F.explode("lengths").alias("n"))
        .filter(F.col("i") + F.col("n") - 1 <= F.length(column))
        .select(*texts.columns, F.substring(column, F.col("i"), F.col("n")).alias("piece"))
    )


def _names_in_text(texts: DataFrame, cat: DataFrame) -> DataFrame:
    """(t, item_pos) for every catalog name occurring inside t: an equi-join on pieces of the texts."""
    names = cat.filter(F.col("ln") != "").select("item_pos", F.col("ln").alias("needle"))
    lengths = names.agg(F.collect_set(F.least(F.length("needle"), F.lit(HEAD)))).scalar()
    pieces = _pieces(texts, "t", names, lengths)
    return pieces.join(names, pieces["piece"] == names["needle"]).select("t", "item_pos")


def _text_in_names(texts: DataFrame, cat: DataFrame) -> DataFrame:
    """(t, item_pos) where t is a substring of a catalog name: an equi-join on pieces of the names."""
    lengths = F.sequence(F.lit(1), F.lit(HEAD))
    pieces = _pieces(cat.select("item_pos", "ln"), "ln", texts.select(F.col("t").alias("needle")), lengths)
    firsts = pieces.groupBy("piece").agg(F.min("item_pos").alias("item_pos"))
    return texts.join(firsts, texts["t"] == firsts["piece"]).select("t", "item_pos")


# Texts and names with more known tokens than this are compared pair by pair.
SET_TOKENS = 10
# Texts, or names, whose sets of tokens one task forms.
TASK_TEXTS = 20_000


def _token_sets(tokens: str) -> F.Column:
    """Every non-empty set of a sorted array's tokens, each token followed by a space."""
    sets = F.aggregate(
        tokens,
        F.array(F.lit("")),
        lambda found, tok: F.concat(found, F.transform(found, lambda s: F.concat(s, tok, F.lit(" ")))),
    )
    return F.filter(sets, lambda s: s != "")


def _most_shared(tokens: DataFrame, cat: DataFrame, stop_tokens) -> DataFrame:
    """(t, item_pos): the name that shares the most tokens with t (t, toks), if no other shares as many.

    Common words stand in a large part of all names, so pairs of texts and names
    that share a word grow with the product of both. Instead, names are counted
    by each set of their tokens, and texts look up their own sets. The largest
    sets found belong to the best names, each of which has exactly one of them.

    Texts and names are dealt to tasks by their number: each is short but has
    up to 1,023 sets, so tasks of a certain size in bytes could get far too many.
    """
    tasks = 1 + tokens.count() // TASK_TEXTS
    names = cat.select("item_pos", F.array_sort(_tokens("ln", stop_tokens)).alias("toks"))
    words = names.select("item_pos", F.size("toks").alias("size"), F.explode("toks").alias("tok"))
    texts = (
        tokens.select("t", F.explode("toks").alias("tok"))
        .join(words.select("tok").distinct(), "tok")
        .repartition(tasks, "t")
        .groupBy("t")
        .agg(F.array_sort(F.collect_list("tok")).alias("toks"))
    )
    few = F.size("toks") <= SET_TOKENS

    names_by_set = (
        names.filter(few)
        .repartition(1 + cat.count() // TASK_TEXTS, "item_pos")
        .select("item_pos", F.explode(_token_sets("toks")).alias("set"))
        .groupBy("set")
        .agg(F.count(F.lit(1)).alias("names"), F.min("item_pos").alias("item_pos"))
    )
    # The sets are many times as many as their texts and names, which no estimate of their size shows: never broadcast them.
    by_set = (
        texts.filter(few)
        .select("t", F.explode(_token_sets("toks")).alias("set"))
        .join(names_by_set.hint("merge"), "set")
        .select("t", (F.size(F.split("set", " ")) - 1).cast("bigint").alias("n"), "names", "item_pos")
    )

    def one_by_one(some_texts: DataFrame, some_words: DataFrame) -> DataFrame:
        pairs = some_texts.select("t", F.explode("toks").alias("tok")).join(some_words, "tok")
        shared = pairs.groupBy("t", "item_pos").agg(F.count(F.lit(1)).alias("n"))
        return shared.select("t", "n", F.lit(1).cast("bigint").alias("names"), "item_pos")

    found = (
        by_set.unionByName(one_by_one(texts.filter(~few), words))
        .unionByName(one_by_one(texts.filter(few), words.filter(F.col("size") > SET_TOKENS)))
        .repartition(tasks, "t")
        .groupBy("t", "n")
        .agg(F.sum("names").alias("names"), F.min("item_pos").alias("item_pos"))
    )
    best = found.groupBy("t").agg(F.max_by("names", "n").alias("names"), F.max_by("item_pos", "n").alias("item_pos"))
    return best.filter(F.col("names") == 1).select("t", "item_pos")


def match_texts(texts: DataFrame, catalog: DataFrame, stop_tokens=GENERIC_TOKENS) -> DataFrame:
    """For distinct normalised texts ``t``: the matched ``item_name`` and ``match_stage``."""
    cat = _catalog(catalog)
    # Every stage reads the distinct texts, which are far fewer than the lines they come from: find them once.
    d = materialize(texts.select("t").filter(F.col("t").isNotNull() & (F.col("t") != "")).distinct(), "texts")

    tok = d.select("t", _tokens("t", stop_tokens).alias("toks")).filter(F.size("toks") > 0)
    found = {
        "exact": d.join(cat, d["t"] == cat["ln"]).select("t", "item_pos"),
        "contains": _text_in_names(tok.select("t"), cat).unionByName(_names_in_text(tok.select("t"), cat)),
        "tokens": _most_shared(tok, cat, stop_tokens),
    }
    candidates = reduce(DataFrame.unionByName, [c.withColumn("stage", F.lit(stage)) for stage, c in found.items()])
    firsts = candidates.groupBy("t").agg(
        *[F.min(F.when(F.col("stage") == stage, F.col("item_pos"))).alias(stage) for stage in found]
    )
    staged = firsts.select(
        "t",
        F.coalesce(*found).alias("item_pos"),
        F.coalesce(*[F.when(F.col(stage).isNotNull(), stage) for stage in found]).alias("match_stage"),
    )
    return staged.join(cat.select("item_pos", "item_name"), "item_pos").select("t", "item_name", "match_stage")


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``seq``: resent copies of a line are identical and count once.

    As copies are whole, a distinct over all columns suffices, and it runs as a
    hash aggregate with a map-side combine.
    """
    return order_lines.distinct()


def resolve_lines(lines: DataFrame, catalog: DataFrame, stop_tokens=GENERIC_TOKENS) -> DataFrame:
    """``lines`` with ``item_name`` and ``match_stage`` added (null when nothing matches)."""
    keyed = lines.withColumn("t", norm_key("description"))
    matches = match_texts(keyed.select("t"), catalog, stop_tokens)
    return keyed.join(matches, "t", "left").drop("t")


def resolve_items(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct line: its catalog item and the stage that matched, or nulls."""
    return resolve_lines(distinct_lines(order_lines), catalog).select("seq", "item_name", "match_stage")


def validate_lines(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Why each line cannot be processed: an unknown item first, then a bad quantity."""
    r = resolve_lines(distinct_lines(order_lines), catalog)
    reason = (
        F.when(F.col("item_name").isNull(), "not_in_catalog")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "invalid_quantity")
    )
    return r.select("seq", "request_id", "item_name", reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    )


def unmatched_descriptions(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Descriptions that match no item, by normalised text, with line, request and quantity totals."""
    r = resolve_lines(distinct_lines(order_lines), catalog).filter(F.col("item_name").isNull())
    return r.groupBy(F.coalesce(norm_key("description"), F.lit("")).alias("norm")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("request_id").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("quantity"),
        F.min("seq").alias("first_seq"),
    )


def approx_top_descriptions(order_lines: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent unmatched descriptions.

    Counts are combined map-side by the hash aggregate, so every estimate is
    exact (within any error bound) and the hot description is never shuffled
    row by row; only the top ``k`` reach the final ordering.
    """
    r = resolve_lines(distinct_lines(order_lines), catalog).filter(F.col("item_name").isNull())
    counts = r.groupBy(F.coalesce(norm_key("description"), F.lit("")).alias("norm")).agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    order = [F.col("est_lines").desc(), F.col("norm").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "norm", "est_lines")
