"""Finding benchmark passages in training text, with built-in functions only.

The hashes of the benchmark's word windows are broadcast. Every window of every document is looked up where
it is read, so only hits are shuffled, and each hit is then verified word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.expressions import count_words, let, lower_ascii
from secweave.llm.frames import attach, temp_column_name, split_by_keys, text_or_empty
from secweave.operators.lookups import lookup, union_tiers
from secweave.sources.scratch import materialize, materialize_and_count

# All of ASCII but letters and digits separates words. Java tests listed characters faster than ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
GAP = f"[{SEPARATORS}]+"
WORD = f"[^{SEPARATORS}]+"

WINDOW_WORDS = 10

# A benchmark with more windows is broadcast in shares of about this size, with one scan of the documents each.
MAX_BROADCAST_HASHES = 8_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add what each whole `text` shares with a benchmark of `item_id` and `text`.

    Words are compared with A to Z in lower case. A window is `window_words` consecutive words of an item,
    or all words of a shorter one. The added columns are `n_words`; `n_hit`, the words inside any occurrence
    of a window; `spans`, their runs as word positions from 0 with the end exclusive; the sorted `item_ids`;
    and `contaminated`.

    Null and empty texts have no words, on either side. Every row is judged by its own text, whether its id
    is null or repeated. A repeated item counts once, and one without an id hits words but is not listed.
    An empty table stays empty, and the added columns replace any of the same name.
    """
    findings = _summarise_contamination(docs, benchmark, window_words)
    nothing = {
        name: F.array().cast(findings.schema[name].dataType)
        for name in ("spans", "item_ids")
    }
    counted = docs.withColumn("n_words", count_words(text_or_empty(), GAP))
    return attach(counted, _document_key(), findings).withColumns(
        {
            **{name: F.coalesce(name, empty) for name, empty in nothing.items()},
            "n_hit": F.zeroifnull("n_hit"),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing."""
    _, clean = split_by_keys(
        docs,
        _document_key(),
        _find_window_matches(docs, benchmark, window_words).select("key").distinct(),
    )
    return clean


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, with the spans that `find_contamination` finds cut out of `text` and the rest left as it is."""
    spans = temp_column_name()
    findings = _summarise_contamination(docs, benchmark, window_words).select(
        "key", F.col("spans").alias(spans)
    )

    def rebuild(gaps: Column, gap_and_word: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            return F.concat(
                F.array_join(F.slice(gap_and_word, start + 1, end - start), ""),
                gaps[end],
            )

        starts = F.array_prepend(F.col(spans)["end"], 0)
        ends = F.array_append(F.col(spans)["start"], F.size(gaps) - 1)
        return F.array_join(F.zip_with(starts, ends, stretch), "")

    def cut(gaps: Column) -> Column:
        words = F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)
        return let(
            F.zip_with(gaps, words, lambda gap, word: F.concat(gap, word)),
            lambda units: rebuild(gaps, units),
        )

    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        let(F.split(text_or_empty(), WORD), cut)
    )
    return attach(docs, _document_key(), findings).withColumn("text", text).drop(spans)


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def _words() -> Column:
    return F.filter(F.split(lower_ascii(text_or_empty()), GAP), lambda word: word != "")


def _window_hash() -> Column:
    return F.xxhash64("window")


def _explode_windows(rows: DataFrame, key: str) -> DataFrame:
    """Each `window` of `length` consecutive `words`, with its `start`."""
    last_start = F.size("words") - F.col("length")
    starts = rows.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return starts.select(
        key,
        "start",
        F.slice("words", F.col("start") + 1, F.col("length")).alias("window"),
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Every verified occurrence of a `window`: the document's `key`, its `start` there, and the `item_ids`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    item_windows = _explode_windows(
        items.withColumn("length", F.least(F.size("words"), F.lit(window_words))),
        "item_id",
    )
    by_window = item_windows.groupBy("window").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    known, n_known = materialize_and_count(by_window)
    lengths = sorted(
        length for (length,) in known.select(F.size("window")).distinct().collect()
    )

    worded = docs.select(_document_key().alias("key"), _words().alias("words"))
    windows = _explode_windows(
        worded.withColumn("length", F.explode(F.lit(lengths or [window_words]))), "key"
    )
    hashes = known.select(_window_hash().alias("hash")).distinct()
    n_shares = n_known // MAX_BROADCAST_HASHES + 1
    suspected = []
    for number in range(n_shares):
        share = F.broadcast(hashes.filter(F.pmod("hash", n_shares) == number))
        suspected.append(
            materialize(
                windows.join(share, _window_hash() == F.col("hash"), "left_semi")
            )
        )
    return lookup(union_tiers(*suspected), known, "window", "inner", stored=True)


def _summarise_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """The `n_hit`, `spans` and `item_ids` of each contaminated document's `key`."""

    def union_of(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    covered = F.sequence("start", F.col("start") + F.size("window") - 1)
    gathered = (
        _find_window_matches(docs, benchmark, window_words)
        .groupBy("key")
        .agg(
            union_of(covered).alias("hit"),
            union_of(F.col("item_ids")).alias("item_ids"),
        )
    )
    firsts = F.filter(
        "hit", lambda word, index: ~F.get("hit", index - 1).eqNullSafe(word - 1)
    )
    lasts = F.filter(
        "hit", lambda word, index: ~F.get("hit", index + 1).eqNullSafe(word + 1)
    )
    spans = F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return gathered.select(
        "key",
        F.size("hit").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
