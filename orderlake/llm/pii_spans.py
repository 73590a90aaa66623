"""Extract candidate PII spans from text, with their offsets and surrounding context.

The patterns never backtrack or retry within a run of same-class characters, so they run in linear time without
growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.columns import array_sum, bind, prefix_sums

CONTEXT_CHARACTERS = 32
# Capitalised words that introduce a name and are not part of it.
SALUTATIONS = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora|Dear|Hello|Hi|Contact|Call|Ask|Patient"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(extract_digits(value)).between(12, 19) & (
        array_sum(terms) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiKind:
    """A PII category whose candidate spans are the leftmost non-overlapping matches of ``pattern``.

    ``needs`` is a prefilter: a character the text must contain, or ``digit`` for any digit. ``proof`` is an optional
    validator, and a span that passes it is always treated as PII.
    """

    name: str
    needs: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


PII_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiKind("ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiKind("card", "digit", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    PiiKind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    PiiKind(
        "local_phone",
        "digit",
        r"(?=[(\d])(?<![\w+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
    ),
    PiiKind("national_id", "digit", r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])"),
    PiiKind(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    PiiKind(
        "birth_date",
        "digit",
        r"(?=\d)(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b",
    ),
    PiiKind("address", "digit", r"\d(?<![\w.-].)\d{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+"),
    PiiKind(
        "secret",
        "digit",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
    ),
    PiiKind(
        "name",
        " ",
        r"(?=\p{Lu})(?<!\p{L})(?!(?:"
        + SALUTATIONS
        + r") )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
    ),
)
VALIDATED_KINDS = tuple(kind.name for kind in PII_KINDS if kind.proof)


def find_candidate_spans(text: Column) -> Column:
    """Return an array of candidate spans of every kind. Each has ``start`` and ``end`` offsets in code points,
    ``rank``, ``kind``, ``value``, a ``proven`` flag, and the lowercased context ``before`` and ``after`` it.
    """

    def find_all_spans(bound_text: Column, has_digit: Column) -> Column:
        def find_spans_of_kind(rank: int, kind: PiiKind) -> Column:
            passes_prefilter = (
                has_digit if kind.needs == "digit" else bound_text.contains(kind.needs)
            )
            values = F.when(
                passes_prefilter,
                F.regexp_extract_all(bound_text, F.lit(kind.pattern), 0),
            )
            return bind(
                values,
                lambda matches: F.when(
                    F.size(matches) > 0,
                    _locate_matches(bound_text, matches, rank, kind),
                ),
            )

        return F.flatten(
            F.array_compact(
                F.array(
                    *[
                        find_spans_of_kind(rank, kind)
                        for rank, kind in enumerate(PII_KINDS)
                    ]
                )
            )
        )

    return bind(
        text,
        lambda bound_text: bind(
            bound_text.rlike("[0-9]"),
            lambda has_digit: find_all_spans(bound_text, has_digit),
        ),
    )


def _locate_matches(text: Column, matches: Column, rank: int, kind: PiiKind) -> Column:
    """Convert regex matches to spans with offsets.

    Spark does not return match positions, so each end offset is the cumulative length of the matches and gaps up to it.
    """

    def build_spans(gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            return F.struct(
                (ends[i] - F.length(value)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.lit(kind.name).alias("kind"),
                value.alias("value"),
                (kind.proof(value) if kind.proof else F.lit(False)).alias("proven"),
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARACTERS))).alias("before"),
                F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS))).alias("after"),
            )

        return F.transform(matches, build_span)

    def build_spans_from_gaps(gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind(prefix_sums(lengths), lambda ends: build_spans(gaps, ends))

    return bind(F.split(text, kind.pattern), build_spans_from_gaps)
