"""Quality rules that check whether a document looks like ordinary text in its language.

Each document's character class and common word histograms are compared with its language's
reference distributions by Jensen-Shannon distance. The first detects symbol runs, all-caps text and
tables; the second detects menus, word lists and gibberish. Basic rules reject short or repetitive
texts. All metrics are computed per row, without Python UDFs.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    WORD_PATTERN,
    column,
    let,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
    array_sum,
    join_lookup_table,
    extract_words,
)
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.scratch import Scratch

# Lowercase or caseless letters, whitespace, uppercase letters, sentence punctuation and digits. All
# other characters form a final class. Each class is removed before the next is counted.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"\s",
    r"\p{L}",
    r"""[.,;:'"()\-«»„“”‘’。、，]""",
    r"\p{N}",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A histogram is checked only if the text meets its minimum length.

    Short texts above that minimum are still noisy, so each distance threshold is widened by
    ``noise_allowance`` times the divergence expected from sampling alone.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_class_distance: float = 0.15
    max_word_distance: float = 0.28
    min_chars_for_classes: int = 100
    min_words_for_words: int = 50
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class ReferenceDistributions:
    """One row per ``language``, with its ``class_shares``, ``common_words`` and ``word_shares``.

    The last share covers all remaining characters or words. ``pooled_class_shares`` is the
    character class distribution across all languages.
    """

    table: DataFrame
    languages: int
    pooled_class_shares: tuple[float, ...]


def fit_reference_distributions(
    docs: DataFrame,
    common_words: int = 20,
    min_words: int = 1_000,
    text_col: str = "text",
    language_col: str = "lang",
) -> ReferenceDistributions:
    """Fit per-language distributions on all of ``docs``, either the corpus or known-good text.

    Null languages and those with fewer than ``min_words`` words get no reference. To keep
    low-quality text from skewing the result, common words must be alphabetic, and class shares are
    averaged as square roots, which is robust to a minority of outliers.
    """
    texts = docs.select(
        column(language_col).alias("language"), text_or_empty(text_col).alias("text")
    )
    scratch = Scratch(docs.sparkSession)
    class_indexes = range(len(CHARACTER_CLASSES) + 1)
    weighted_roots = let(
        count_character_classes(F.col("text")),
        lambda counts: F.transform(
            counts, lambda n: F.ceil(F.sqrt(n * array_sum(counts)))
        ),
    )
    root_sums = F.array(*(F.sum(F.col("roots")[i]) for i in class_indexes)).alias(
        "roots"
    )
    class_roots = scratch.keep(
        texts.select("language", F.explode(F.array(weighted_roots)).alias("roots"))
        .groupBy("language")
        .agg(root_sums)
    )
    pooled = [(root or 0) ** 2 for root in class_roots.agg(root_sums).first()[0]]

    word_counts = scratch.keep(
        texts.filter(F.col("language").isNotNull())
        .select("language", F.explode(extract_words(F.col("text"))).alias("word"))
        .groupBy("language", "word")
        .agg(F.count("*").alias("uses"))
    )
    language_totals = word_counts.groupBy("language").agg(F.sum("uses").alias("words"))
    alphabetic_words = word_counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    top_words = (
        top_n_per_group(
            alphabetic_words,
            ["language"],
            [F.desc("uses"), "word"],
            common_words,
            "rank",
        )
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "uses"))).alias("top")
        )
    )
    table, n_languages = scratch.keep_counting(
        class_roots.join(
            language_totals.filter(F.col("words") >= min_words), "language"
        )
        .join(top_words, "language")
        .select(
            "language",
            _normalize_counts(F.transform("roots", lambda root: F.pow(root, 2))).alias(
                "class_shares"
            ),
            F.col("top.word").alias("common_words"),
            _normalize_counts(
                _append_remainder(F.col("top.uses"), F.col("words"))
            ).alias("word_shares"),
        )
    )
    scratch.discard(class_roots, word_counts)
    return ReferenceDistributions(
        table, n_languages, tuple(count / max(sum(pooled), 1) for count in pooled)
    )


def evaluate_quality(
    docs: DataFrame,
    references: ReferenceDistributions,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Add the basic counts, ``base_failed``, both distances, and the overall ``kept`` flag.

    If a text is too short for a distance, that distance is null and its check is skipped. If its
    language has no reference, only character classes are compared, against the pooled distribution.
    A text without words has zero counts and fails the basic rules.
    """
    df = nest_input_columns(
        docs, text=text_or_empty(text_col), language=column(language_col)
    )
    df = join_lookup_table(df, references.table, "language", references.languages)
    text = F.col("text")
    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    class_shares = F.coalesce(
        "class_shares", F.lit(list(references.pooled_class_shares))
    )

    def compute_metrics(words: Column) -> Column:
        word_counts = _append_remainder(
            _count_occurrences(words, F.col("common_words")), F.size(words)
        )
        word_distance = js_distance(word_counts, F.col("word_shares"))
        class_distance = js_distance(count_character_classes(text), class_shares)
        counts = {
            "n_chars": F.length(text),
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words, rules.repeat_window),
        }
        has_enough_chars = F.length(text) >= max(rules.min_chars_for_classes, 1)
        has_enough_words = F.size(words) >= max(rules.min_words_for_words, 1)
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.when(has_enough_chars, class_distance).alias("class_distance"),
            F.when(has_enough_words, word_distance).alias("word_distance"),
        )

    def is_outlier(
        distance_col: str, threshold: float, shares: Column, sample_size: Column
    ) -> Column:
        sampling_noise = F.try_divide(F.size(shares) - 1, 8 * math.log(2) * sample_size)
        exceeds_threshold = (
            F.pow(distance_col, 2)
            > threshold**2 + rules.noise_allowance * sampling_noise
        )
        return F.coalesce(exceeds_threshold, F.lit(False))

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    is_class_outlier = is_outlier(
        "class_distance", rules.max_class_distance, class_shares, n_chars
    )
    is_word_outlier = is_outlier(
        "word_distance", rules.max_word_distance, F.col("word_shares"), n_words
    )
    # Use a generator so the metrics are computed only once, even with a filter on ``kept``.
    evaluated = (
        df.select("*", F.inline(F.array(let(extract_words(text), compute_metrics))))
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~(F.col("base_failed") | is_class_outlier | is_word_outlier)
        )
    )
    return restore_input_columns(
        evaluated,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "class_distance", "word_distance"),
    )


def js_distance(counts: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a histogram and the expected shares."""

    def divergence(p: Column, q: Column) -> Column:
        mean = (p + q) / 2
        kl_terms = [
            F.when(prob > 0, prob * F.log2(prob / mean)).otherwise(0.0)
            for prob in (p, q)
        ]
        return (kl_terms[0] + kl_terms[1]) / 2

    return F.sqrt(
        F.abs(
            array_sum(
                F.zip_with(_normalize_counts(counts), shares, divergence), "double"
            )
        )
    )


def count_character_classes(text: Column) -> Column:
    """Count the characters in each class, with a final count for all other characters.

    ASCII lowercase letters and spaces make up most text, so one cheap pass removes both first.
    """

    def count_classes(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.length(remaining))
        return let(
            F.regexp_replace(remaining, classes[0] + "+", ""),
            lambda stripped: F.array_prepend(
                count_classes(stripped, classes[1:]),
                F.length(remaining) - F.length(stripped),
            ),
        )

    def combine_counts(remaining: Column) -> Column:
        ascii_counts = let(
            F.octet_length(F.replace(text, F.lit(" "))),
            lambda size: F.array(
                size - F.octet_length(remaining), F.octet_length(text) - size
            ),
        )
        return F.zip_with(
            count_classes(remaining, CHARACTER_CLASSES),
            ascii_counts,
            lambda a, b: a + F.zeroifnull(b),
        )

    return let(
        F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""), combine_counts
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by any n-gram of ``ngram_size`` words that occurs more than once.

    Duplicates are found by sorting. Each n-gram is first packed into a long, with a hash of three
    of its words in the high bits and its start in the low bits. Only n-grams that share a hash are
    then sorted by their full text.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def has_duplicate(item: Column, index: Column) -> Column:
                prev_key, next_key = (
                    key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
                )
                return (key(item) == prev_key) | (key(item) == next_key)

            return F.filter(sorted_items, has_duplicate)

        return let(F.sort_array(items), keep_adjacent_duplicates)

    def pack_ngram(first_word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            first_word, words[start + ngram_size // 2], words[start + (ngram_size - 1)]
        )
        return F.shiftleft(ngram_hash.cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        )
        return F.struct(ngram.alias("run"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(ngram_size))

        return array_sum(F.transform(starts, count_new_words))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (ngram_size - 1), F.lit(0))
    )
    candidates = find_duplicates(
        F.transform(first_words, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda item: item["run"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _count_occurrences(words: Column, target_words: Column) -> Column:
    """Count each target word by how much a string replacement shortens the joined words."""

    def join_short_words(max_bytes: Column) -> Column:
        short_words = F.filter(words, lambda word: F.octet_length(word) <= max_bytes)
        return F.concat(F.lit("\t"), F.array_join(short_words, " \t"), F.lit(" "))

    def count_targets(joined: Column) -> Column:
        def count_word(word: Column) -> Column:
            entry = F.concat(F.lit("\t"), word)
            replaced = F.replace(joined, F.concat(entry, F.lit(" ")), entry)
            return F.octet_length(joined) - F.octet_length(replaced)

        return F.transform(target_words, count_word)

    max_bytes = F.array_max(
        F.transform(target_words, lambda word: F.octet_length(word))
    )
    return let(let(max_bytes, join_short_words), count_targets)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<long>"),
        lambda values: F.array_append(values, total - array_sum(values)),
    )


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        total = array_sum(values, "double")
        return let(
            total,
            lambda divisor: F.transform(values, lambda n: F.try_divide(n, divisor)),
        )

    return let(counts, divide_by_total)
