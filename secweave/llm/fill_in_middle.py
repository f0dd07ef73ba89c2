"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), which moves a text's middle to the end.

Two cut points are derived from a hash of the id, as indices into the text's units: code points, words or lines. A skip
list over the units maps each index to an exact text offset. The transformation is deterministic and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.frames import temp_column_name, text_or_empty
from secweave.llm.skip_list import SkipList
from secweave.llm.tasks import chunks, ship_package
from secweave.llm.words import run_offsets

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

CUT_FIELDS = ("n_units", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")

# UTF-8 sequence length indexed by leading byte; 0 for continuation bytes.
_UTF8_SEQUENCE_LENGTH = np.repeat(np.uint8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])


class Units(NamedTuple):
    """Flattened units for a batch of texts: the count per text, and each unit's length in code points and bytes."""

    counts: np.ndarray
    code_points: np.ndarray
    bytes: np.ndarray


type Splitter = Callable[[pa.Array], Units]


def code_points(texts: pa.Array) -> Units:
    """Split texts into one unit per code point."""
    encoded = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    lengths = _UTF8_SEQUENCE_LENGTH.take(np.frombuffer(encoded, np.uint8))
    lengths = lengths[lengths > 0]
    return Units(
        pc.utf8_length(texts).to_numpy().astype(np.int64),
        np.ones_like(lengths),
        lengths,
    )


@dataclass(frozen=True)
class RegexSplitter:
    """Split texts into units after each pattern match, from left to right. Any trailing text is the last unit."""

    pattern: str

    def __call__(self, texts: pa.Array) -> Units:
        counts, units = [], []
        for text in texts.to_pylist():
            boundaries = dict.fromkeys(
                [
                    0,
                    *(match.end() for match in re.finditer(self.pattern, text)),
                    len(text),
                ]
            )
            counts.append(len(boundaries) - 1)
            units += (text[start:end] for start, end in pairwise(boundaries))
        unit_array = pa.array(units, pa.large_string())
        return Units(
            np.array(counts),
            pc.utf8_length(unit_array).to_numpy(),
            pc.binary_length(unit_array).to_numpy(),
        )


WORDS = RegexSplitter(r"\s+")
LINES = RegexSplitter(r"\n")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. None may contain another or partially overlap itself or another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        has_nested = any(token in other for token, other in permutations(self.all, 2))
        suffixes = [
            token[start:] for token in self.all for start in range(1, len(token))
        ]
        if has_nested or any(
            token.startswith(suffix) for token, suffix in product(self.all, suffixes)
        ):
            raise ValueError(
                f"The sentinels {self.all} could be misread where they meet a text"
            )

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame,
    splitter: Splitter = code_points,
    percent_moved: int = 90,
    percent_suffix_first: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to each full `text`, adding `output`, `form`, `n_units`, `prefix_chars` and `middle_chars`.

    The first four 32-bit words of the SHA-256 of `<seed>:<doc_id>` serve as random draws. The first two, modulo
    `n_units + 1`, are the cut points. The third samples `percent_moved` of the texts for transformation, and the fourth
    selects suffix-first (`spm`) or prefix-first (`psm`) order. Equal cut points produce an empty middle.

    Texts that are not sampled, are null or empty, or contain a sentinel are `plain`: the output is the text and the
    segment lengths are null. Invalid UTF-8 bytes become replacement characters. A null id is treated as empty, and
    duplicate rows get the same cut points. Empty input produces empty output, and the added columns overwrite any of
    the same name.
    """
    if not (0 <= percent_moved <= 100 and 0 <= percent_suffix_first <= 100):
        raise ValueError("A percentage lies between 0 and 100")
    ship_package(docs.sparkSession)
    temp_cols = [temp_column_name() for _ in range(3)]
    text, draws, cuts = map(F.col, temp_cols)
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    hash_values = F.array(
        *(
            F.conv(digest.substr(8 * index + 1, 8), 16, 10).cast("long")
            for index in range(4)
        )
    )
    prepared = docs.withColumns(
        dict(zip(temp_cols, [F.make_valid_utf8(text_or_empty()), hash_values]))
    )
    with_cuts = prepared.withColumn(
        temp_cols[-1], _make_cut_udf(splitter)(text, draws[0], draws[1])
    )

    is_plain = (text == "") | (draws[2] % 100 >= percent_moved)
    for token in sentinels.all:
        is_plain |= text.contains(token)
    form = (
        F.when(is_plain, PLAIN)
        .when(draws[3] % 100 < percent_suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    is_transformed = F.col("form") != PLAIN
    output_columns = {
        "n_units": cuts["n_units"],
        **{
            name: F.when(is_transformed, cuts[name])
            for name in ("prefix_chars", "middle_chars")
        },
        "output": _rearrange_text(text, cuts, F.col("form"), sentinels),
    }
    return (
        with_cuts.withColumn("form", form).withColumns(output_columns).drop(*temp_cols)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = sentinels.all
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _make_cut_udf(splitter: Splitter) -> Callable[..., Column]:
    def compute_cuts(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        cuts = np.hstack(
            [
                _find_cuts(splitter(texts[chunk]), draws[:, chunk])
                for chunk in chunks(texts)
            ]
        )
        return pa.StructArray.from_arrays(list(cuts), CUT_FIELDS)

    return F.arrow_udf(compute_cuts, ", ".join(f"{name} long" for name in CUT_FIELDS))


def _find_cuts(units: Units, draws: np.ndarray) -> np.ndarray:
    """Compute the `CUT_FIELDS` for a batch of texts using one shared skip list."""
    cuts = np.sort(draws % (units.counts + 1), axis=0)
    ranks = run_offsets(units.counts)[:-1] + np.vstack(
        [np.zeros_like(units.counts), cuts]
    )
    prefix_sums = SkipList(units.code_points, units.bytes).before(ranks.ravel())
    lengths = (
        np.diff(offsets.reshape(ranks.shape), axis=0)
        for offsets in (prefix_sums.code_points, prefix_sums.bytes)
    )
    return np.vstack([units.counts, *lengths])


def _rearrange_text(
    text: Column, cuts: Column, form: Column, sentinels: Sentinels
) -> Column:
    def build_segment(token: str, start: Column, end: Column) -> Column:
        segment_bytes = F.substring(
            text.cast("binary"), start.cast("int") + 1, (end - start).cast("int")
        )
        return F.concat(F.lit(token), segment_bytes.cast("string"))

    first_cut = cuts["prefix_bytes"]
    second_cut = cuts["prefix_bytes"] + cuts["middle_bytes"]
    prefix = build_segment(sentinels.prefix, F.lit(0), first_cut)
    middle = build_segment(sentinels.middle, first_cut, second_cut)
    suffix = build_segment(sentinels.suffix, second_cut, F.octet_length(text))
    return (
        F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
