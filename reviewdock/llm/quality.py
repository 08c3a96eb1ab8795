"""Quality filtering: per-document metrics and per-host boilerplate removal.

Uses only built-in Spark functions. Evaluation scans the text once and shuffles only hashes and
counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewdock.llm.columns import WORD, let, text_or_empty, total, words_of
from reviewdock.storage import materialise

_SYMBOL = "[#*$%&|<>]"
_TO_END_OF_LETTERED_WORD = rf"\P{{L}}*+(?>{WORD})"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base checks, boilerplate detection and removal limits.

    A text fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them fall in repeated n-grams of `repeat_window` words.

    A line is boilerplate on a host if it appears in more than `max_line_documents` of that host's
    documents, regardless of host size. Short lines can recur by chance, so they must also appear in
    more than `max_line_share` of the host's documents. A line is short if it has fewer than
    `long_line_words` words containing a letter and, to handle scripts without spaces, fewer than
    `long_line_chars` characters after normalisation.

    A document is flagged as `depleted` if boilerplate makes up more than `max_removed_share` of its
    words, or if removing it leaves fewer than `min_words`.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    long_line_words: int = 3
    long_line_chars: int = 20


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: Column | str = "source",
) -> DataFrame:
    """Compute quality metrics, detect boilerplate and flag which documents to keep.

    Returns `doc_id` and:

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: the number of words in repeated n-grams, including first occurrences;
    - `base_failed`, `depleted`, and `kept`, which is true if both are false;
    - `removed_lines` and `n_removed_words`: the boilerplate's 0-based line numbers and word count.

    Lines are normalised to lowercase letters and digits for comparison, with all numbers treated as
    equal. A line with no letters or digits is never removed. Identical texts count once per host,
    and a line that is boilerplate on any of their hosts is removed from all of them. This prevents
    exact duplicates from being emptied or diverging before deduplication. Null hosts are treated as
    a single host. Null or empty text fails.

    Near-duplicates share lines, so they would all be flagged as depleted. To avoid this, a line is
    treated as the body text of such a group if, among texts that contain it and pass the base
    checks, most are depleted. Of the texts that would pass with their body lines restored, the one
    with the smallest id retains them all and loses only its other boilerplate. This leaves one or a
    few representatives per group for deduplication to choose from.
    """
    return _compute_quality_results(docs, thresholds, host_col).drop("row_key")


def filter_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: Column | str = "source",
) -> DataFrame:
    """Return the full rows that pass `evaluate_quality`, with boilerplate removed from `text`."""
    passed = (
        _compute_quality_results(docs, thresholds, host_col)
        .filter("kept")
        .select("row_key", "removed_lines")
        .distinct()
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("doc"))
    keyed_docs = keyed_docs.join(materialise(passed), "row_key")
    cleaned_text = _remove_lines(col("doc.text"), col("removed_lines"))
    return keyed_docs.select(
        col("doc").withField("text", cleaned_text).alias("doc")
    ).select("doc.*")


def _compute_quality_results(
    docs: DataFrame, thresholds: QualityThresholds, host_col: Column | str
) -> DataFrame:
    profiles = materialise(_profile_documents(docs, thresholds, host_col)).select(
        "*", "row_key.*"
    )
    group_cols = ["text_key", "n_words", "n_repeat_words"]
    lines = profiles.select(*group_cols, "doc_id", "host_key", inline("lines"))
    removals = materialise(
        lines.join(
            materialise(_find_boilerplate_lines(profiles, lines, thresholds)),
            "line_key",
            "left_semi",
        )
        .groupBy(*group_cols)
        .agg(
            F.min("doc_id").alias("doc_id"),
            collect_set(struct("line_no", "line_words", "line_key")).alias("lines"),
            _collect_removed_lines(lit(True)),
        )
    )
    representatives = materialise(_select_group_representatives(removals, thresholds))
    base_failed = _fails_base_checks(thresholds)
    depleted = _exceeds_removal_limits(thresholds)
    return (
        profiles.join(removals.select("text_key", "removed"), "text_key", "left")
        .join(representatives, "text_key", "left")
        .withColumn("removed", coalesce("still_removed", "removed"))
        .withColumn("n_removed_words", _removed_word_count())
        .select(
            "row_key",
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & ~depleted).alias("kept"),
            depleted.alias("depleted"),
            "n_removed_words",
            coalesce("removed.line_no", array()).alias("removed_lines"),
        )
    )


def _fails_base_checks(thresholds: QualityThresholds) -> Column:
    n_words = col("n_words")
    return (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )


def _exceeds_removal_limits(thresholds: QualityThresholds) -> Column:
    n_words = col("n_words")
    n_removed = _removed_word_count()
    return (n_removed > 0) & (
        (n_removed > thresholds.max_removed_share * n_words)
        | (n_words - n_removed < thresholds.min_words)
    )


def _removed_word_count() -> Column:
    return coalesce(total(col("removed.line_words")), lit(0))


def _collect_removed_lines(condition: Column) -> Column:
    """Aggregate the lines matching `condition` into a sorted array, deduplicated across hosts."""
    line = when(condition, struct("line_no", "line_words"))
    return sort_array(collect_set(line)).alias("removed")


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the `line_key`s over the thresholds, aggregating by document first to avoid skew."""
    host_sizes = materialise(
        profiles.groupBy("host_key").agg(
            count_distinct("text_key").alias("host_documents")
        )
    )
    return (
        lines.groupBy("host_key", "line_key", "text_key")
        .agg(bool_or("is_long").alias("is_long"))
        .groupBy("host_key", "line_key")
        .agg(count("*").alias("documents"), count_if("is_long").alias("long_documents"))
        .filter(col("documents") > thresholds.max_line_documents)
        .join(host_sizes, "host_key")
        .filter(
            (col("long_documents") > thresholds.max_line_documents)
            | (col("documents") > thresholds.max_line_share * col("host_documents"))
        )
        .select("line_key")
    )


def _select_group_representatives(
    removals: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the `text_key` and `still_removed` lines of near-duplicate group representatives."""
    base_passed = removals.filter(~_fails_base_checks(thresholds)).withColumn(
        "depleted", _exceeds_removal_limits(thresholds)
    )
    body_lines = materialise(
        base_passed.select(
            "depleted", explode(array_distinct("lines.line_key")).alias("line_key")
        )
        .groupBy("line_key")
        .agg((2 * count_if("depleted") > count("*")).alias("is_body"))
        .filter("is_body")
    )
    is_body = col("is_body").isNotNull()
    candidates = materialise(
        base_passed.filter("depleted")
        .select("text_key", "doc_id", "n_words", inline("lines"))
        .join(body_lines, "line_key", "left")
        .groupBy("text_key", "doc_id", "n_words")
        .agg(
            _collect_removed_lines(~is_body),
            collect_set(when(is_body, col("line_key"))).alias("body"),
        )
        .filter(~_exceeds_removal_limits(thresholds))
    )
    representative_keys = (
        candidates.select("doc_id", "text_key", explode("body").alias("line_key"))
        .groupBy("line_key")
        .agg(F.min(struct("doc_id", "text_key"))["text_key"].alias("text_key"))
    )
    representatives = candidates.join(representative_keys, "text_key", "left_semi")
    return representatives.select("text_key", col("removed").alias("still_removed"))


def _row_key() -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_key")).alias(
        "row_key"
    )


def _profile_documents(
    docs: DataFrame, thresholds: QualityThresholds, host_col: Column | str
) -> DataFrame:
    """Compute per-document metrics, plus a hash and word count for each line."""
    long_line_pattern = (
        f"^(?:{_TO_END_OF_LETTERED_WORD}){{{thresholds.long_line_words}}}"
    )

    def profile_line(line: Column, line_no: Column) -> Column:
        def build_profile(normalised: Column) -> Column:
            is_long = (length(normalised) >= thresholds.long_line_chars) | line.rlike(
                long_line_pattern
            )
            return struct(
                line_no.alias("line_no"),
                when(normalised != "", xxhash64("host_key", normalised)).alias(
                    "line_key"
                ),
                size(col("line_words")[line_no]).alias("line_words"),
                is_long.alias("is_long"),
            )

        return let(_normalise_line(line), build_profile)

    # Spark does not inline generator output, so lambdas can use these arrays without recomputation.
    tokenised = let(
        split("text", "\n"),
        lambda lines: struct(
            lines.alias("lines"), transform(lines, words_of).alias("line_words")
        ),
    )
    lines_with_words = F.filter("lines", lambda line: line.rlike(WORD))
    n_dup_lines = let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )
    n_repeat_words = let(
        col("words"),
        lambda words: _count_repeated_words(words, thresholds.repeat_window),
    )
    line_profiles = F.filter(
        transform("lines", profile_line), lambda line: line["line_key"].isNotNull()
    )
    return (
        docs.select(_row_key(), xxhash64(host_col), text_or_empty())
        .toDF("row_key", "host_key", "text")
        .select("*", inline(array(tokenised)))
        .withColumn("words", flatten("line_words"))
        .select(
            "row_key",
            "host_key",
            size("words").cast("long").alias("n_words"),
            length(array_join("words", "")).cast("long").alias("word_chars"),
            regexp_count("text", lit(_SYMBOL)).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            line_profiles.alias("lines"),
        )
    )


def _normalise_line(line: Column) -> Column:
    return regexp_replace(
        lower(regexp_replace(line, r"[^\p{L}\p{M}\d]+", "")), r"\d+", "0"
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A cheap hash check rules out most texts. For the rest, the n-grams are sorted and compared.
    """
    starts = sequence(lit(1), size(words) - ngram_size + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("run"),
            start.alias("start"),
        ),
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["run"].isin(
                get(sorted_ngrams, i - 1)["run"], get(sorted_ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        return total(
            transform(
                sorted_starts,
                lambda start, i: least(
                    get(sorted_starts, i + 1) - start, lit(ngram_size)
                ),
            )
        )

    return (
        when(size(words) <= ngram_size, 0)
        .when(size(array_distinct(hashes)) == size(words) - ngram_size + 1, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return when(size(line_numbers) == 0, text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
