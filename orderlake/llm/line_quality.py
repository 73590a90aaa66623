"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import array_sum, bind, sanitize_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Longer lines are treated as paragraphs, and are not dropped for one matching phrase or missing end punctuation.
SHORT_LINE_LENGTH = 160

# Menu and button labels, matched against the whole line.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "learn more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share this",
    "startseite",
    "weiterlesen",
    "accueil",
    "lire la suite",
    "inicio",
    "leer más",
)
# Phrases from legal, consent and subscription notices, matched anywhere in the line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "derechos reservados",
)

LineRule = Callable[[Column], Column]


def fails_punctuation(line: Column) -> Column:
    """Flag short lines without end punctuation, long lines with no sentence boundary, and symbol-heavy lines."""
    has_end_punctuation = F.right(line, F.lit(8)).rlike(
        r"""[.!?:…。！？।؟]["'”’»)\]]*$"""
    )
    is_paragraph = (F.length(line) > SHORT_LINE_LENGTH) & line.rlike(
        r"[.!?।؟]\s|[。！？]"
    )
    n_symbols = F.regexp_count(line, F.lit(r"[#*$%&<>{}~^=!?]"))
    return ~(has_end_punctuation | is_paragraph) | (
        n_symbols > F.greatest(F.length(line) / 10, F.lit(2))
    )


def is_navigation(line: Column) -> Column:
    """Flag button labels and lines of short, delimited entries such as menus or breadcrumbs."""
    n_separators = F.regexp_count(line, F.lit(r"[|›•·]|[>/»] (?=\p{Lu})"))
    is_nav_label = line.rlike(rf"(?iu)^\W*+(?:{'|'.join(NAVIGATION_PHRASES)})\W*+$")
    return (n_separators >= F.greatest(F.length(line) / 30, F.lit(2))) | (
        (F.length(line) <= SHORT_LINE_LENGTH) & is_nav_label
    )


def is_boilerplate(line: Column) -> Column:
    """Flag short copyright, cookie and subscription notices."""
    return (F.length(line) <= SHORT_LINE_LENGTH) & F.lower(line).rlike(
        "|".join(BOILERPLATE_PHRASES)
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": fails_punctuation,
}


def clean_lines(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.4,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Apply line-level, then document-level quality checks to ``text``, without a shuffle or Python UDFs.

    ``clean_text`` contains the deduplicated, non-blank lines that pass every rule. ``n_<rule>_lines`` counts distinct
    lines by the first rule they fail, and ``lost_share`` is the fraction of characters removed. ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by duplicate 8-grams) describe
    the original text. ``base_failed`` flags too few words or too many repeated ones. A document is ``kept`` unless
    ``base_failed`` is true or ``lost_share`` exceeds ``max_lost_share``.

    Null and empty texts have no words and fail; long texts are not truncated. Rows are evaluated independently, so null
    and duplicate ids pass through unchanged. Empty input gives an empty result.
    """
    text = sanitize_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    stats = F.struct(
        bind(F.array_remove(F.split(text, r"\s"), ""), _word_stats).alias("words"),
        bind(lines, lambda bound_lines: _line_stats(bound_lines, rules)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    )
    # The inline generator blocks predicate pushdown, which would recompute the stats for a downstream filter.
    stats_df = documents.select("doc_id", F.inline(F.array(stats)))
    stats_df = stats_df.select("doc_id", "words.*", "lines.*", "n_symbols")

    def filter_by_failed_rule(rule: str | None) -> Column:
        return F.filter("judged", lambda line: line["broken"].eqNullSafe(rule))["text"]

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    lost_share = F.coalesce(
        1 - F.try_divide(_count_characters(filter_by_failed_rule(None)), "line_chars"),
        F.lit(0.0),
    )
    return stats_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= max_lost_share)).alias("kept"),
        lost_share.alias("lost_share"),
        *[
            F.size(filter_by_failed_rule(rule)).cast("long").alias(f"n_{rule}_lines")
            for rule in rules
        ],
        F.array_join(filter_by_failed_rule(None), "\n").alias("clean_text"),
    )


def _count_characters(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts)).cast("long")


def _line_stats(lines: Column, rules: Mapping[str, LineRule]) -> Column:
    def find_first_failure(line: Column) -> Column:
        return F.coalesce(
            *[F.when(rule(line), name) for name, rule in rules.items()],
            F.lit(None).cast("string"),
        )

    def evaluate_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"),
            bind(F.btrim(line, F.lit(" \t\r\v\f")), find_first_failure).alias("broken"),
        )

    distinct_lines = F.array_distinct(lines)
    return F.struct(
        (F.size(lines) - F.size(distinct_lines)).cast("long").alias("n_dup_lines"),
        _count_characters(lines).alias("line_chars"),
        F.transform(distinct_lines, evaluate_line).alias("judged"),
    )


def _word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        _count_characters(words).alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check short-circuits the common case of no duplicates. Otherwise the n-grams are sorted and compared exactly.
    """
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_ngrams)

    def all_ngrams_distinct(word_hashes: Column) -> Column:
        ngram_hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )
        return F.size(F.array_distinct(ngram_hashes)) == n_ngrams

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_dup_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(dup_starts: Column) -> Column:
        new_words = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(new_words)

    no_duplicates = (n_ngrams < 2) | bind(
        F.transform(words, lambda word: F.xxhash64(word)), all_ngrams_distinct
    )
    return F.when(no_duplicates, 0).otherwise(
        bind(
            bind(F.sort_array(F.transform(starts, build_ngram)), find_dup_starts),
            count_covered,
        )
    )
