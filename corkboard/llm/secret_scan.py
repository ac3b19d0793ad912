"""Finding and redacting credentials, by their shape and by how random they look.

Patterns find the well-known shapes. For the rest, every long run of one class of characters is a
candidate. A window slides over it, keeping a count of each character, and the candidate is a secret
if the Shannon entropy of any window reaches the class's limit and no allow-list pattern explains it.

Only built-in functions are used, and nothing is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.corpus import let, index_range, text_or_empty
from corkboard.llm.spans import merge_spans, slices_outside_spans


@dataclass(frozen=True)
class SecretPattern:
    """A match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if some ``window`` characters of it have ``min_bits`` of entropy each."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, group=2, min_length=8),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.2),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)

# Candidates that are varied but harmless: UUIDs, plain numbers, names and paths that are made of words,
# alphabets, and the placeholders of documentation.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[a-z]?[0-9]++(?![A-Za-z])|[/_-])++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme",
)

REDACTION_MARKER = "[SECRET]"


def _prefix_sums(values: Column) -> Column:
    """The prefix sums of an array. Doubling the stride needs log n passes where appending needs n copies."""

    def add_earlier(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums,
            lambda total, place: total
            + F.coalesce(F.get(sums, place - stride), F.lit(0)),
        )

    return F.aggregate(
        index_range(F.length(F.bin(F.size(values)))), values, add_earlier
    )


def _find_secret_spans(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    is_secret: Callable[[Column], Column],
) -> Column:
    """The leftmost matches of ``pattern`` that are secrets. Their places follow from the text between them."""

    def located(matches: Column) -> Column:
        between = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                between, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def span(match: Column, end: Column) -> Column:
            fields = {
                "start": end - F.length(match),
                "rank": F.lit(rank),
                "kind": F.lit(kind),
                "end": end,
            }
            return F.when(
                is_secret(match),
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )

        return F.when(F.size(matches) > 0, F.zip_with(matches, ends, span)).otherwise(
            F.array()
        )

    return F.filter(
        let(F.regexp_extract_all(text, F.lit(pattern), 0), located),
        lambda span: span.isNotNull(),
    )


def max_window_entropy(
    candidate: Column, characters: CharacterClass, enough: float = math.inf
) -> Column:
    """The highest entropy, in bits a character, of any window of a run of ``characters``; null if it is shorter.

    For counts c in a window of w, the entropy is log2(w) - sum(c log2 c) / w. Each step changes two
    counts, that of the character which enters and that of the one which leaves, and the sum with them.
    The window stops at the first entropy above ``enough``, so a long encoded blob costs little.
    """
    window = characters.window

    def term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def entropy(total: Column) -> Column:
        return math.log2(window) - total / window

    def lowest_sum(codes: Column) -> Column:
        def slide(state: Column, place: Column) -> Column:
            counts = state["counts"]
            enters = codes[place]
            leaves = F.get(codes, place - window)
            gained = term(counts[enters] + 1) - term(counts[enters])
            lost = F.coalesce(
                term(counts[leaves]) - term(counts[leaves] - 1), F.lit(0.0)
            )
            total = F.when(enters == leaves, state["total"]).otherwise(
                state["total"] + gained - lost
            )

            def recount(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == enters).cast("int")
                    - code.eqNullSafe(leaves).cast("int")
                )

            lowest = F.when(place >= window - 1, F.least(state["lowest"], total))
            recounted = F.when(enters == leaves, counts).otherwise(
                F.transform(counts, recount)
            )
            moved = F.struct(
                recounted.alias("counts"), total.alias("total"), lowest.alias("lowest")
            )
            return F.when(entropy(state["lowest"]) > enough, state).otherwise(moved)

        empty = F.struct(
            F.array_repeat(F.lit(0), len(characters.alphabet)), F.lit(0), F.lit(None)
        )
        start = empty.cast("struct<counts: array<int>, total: double, lowest: double>")
        return F.aggregate(index_range(F.size(codes)), start, slide)["lowest"]

    codes = F.transform(
        F.split(candidate, ""),
        lambda letter: F.position(letter, F.lit(characters.alphabet)) - 1,
    )
    return entropy(let(codes, lowest_sum))


@dataclass(frozen=True)
class SecretRules:
    """What counts as a secret. The ``allow_list`` of patterns excuses random-looking runs, but no known shape."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """The secrets of a text as an array of ``kind``, ``start`` and ``end``, by start and then by rule.

        Places count code points from 0, the end is exclusive, and spans of different kinds may overlap.
        """
        found = [
            self._by_shape(text, shape, rank) for rank, shape in enumerate(self.shapes)
        ]
        found += [
            self._by_entropy(text, group, rank)
            for rank, group in enumerate(self.classes, len(found))
        ]
        return F.transform(
            F.sort_array(F.concat(*found)), lambda span: span.dropFields("rank")
        )

    def _by_shape(self, text: Column, shape: SecretPattern, rank: int) -> Column:
        def is_long(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, shape.pattern, shape.group))
                >= shape.min_length
            )

        return _find_secret_spans(text, shape.pattern, shape.kind, rank, is_long)

    def _by_entropy(
        self, text: Column, characters: CharacterClass, rank: int
    ) -> Column:
        def is_random(run: Column) -> Column:
            allowed = F.lit(False)
            for pattern in self.allow_list:
                allowed |= run.rlike(pattern)
            return ~allowed & (
                max_window_entropy(run, characters, characters.min_bits)
                >= characters.min_bits
            )

        runs = f"[{re.escape(characters.alphabet)}]{{{characters.window},}}"
        return _find_secret_spans(text, runs, characters.kind, rank, is_random)


def find_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add ``secrets``, the :meth:`SecretRules.spans` of ``text``, in place of any column of that name.

    Every row is scanned on its own, repeated ones too. A null text has no secrets.
    """
    return documents.withColumn("secrets", rules.spans(text_or_empty()))


def redact_secrets(
    documents: DataFrame,
    rules: SecretRules = SecretRules(),
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Put ``marker`` in place of each secret in ``text``; once for secrets that overlap or touch.

    All rows stay. A null text stays null, and other columns are left as they are.
    """
    pieces = let(
        merge_spans(rules.spans(text_or_empty())),
        lambda secrets: slices_outside_spans(F.col("text"), secrets),
    )
    return documents.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.concat_ws(marker, pieces))
    )
