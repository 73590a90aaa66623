"""Heuristic labeling functions that vote on whether a span is PII, based on format, gazetteers and context."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.pii_spans import VALIDATED_KINDS, SALUTATIONS

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Thomas|Daniel|Paul|Peter|Mary|Patricia|Jennifer|Linda|Elizabeth|"
    "Susan|Sarah|Jane|Emma|Alice|Anna|Hans|Klaus|Stefan|Andreas|Ursula|Sabine|Jean|Pierre|Michel|Marie|Sophie|Claire|"
    "José|Juan|Carlos|Antonio|María|Maria|Carmen|Ana|Laura"
)
FAMILY_NAMES = (
    "Smith|Johnson|Williams|Brown|Jones|Miller|Davis|Wilson|Taylor|Anderson|Moore|Clark|Doe|Müller|Schmidt|Schneider|"
    "Fischer|Weber|Meyer|Martin|Bernard|Dubois|Durand|Dupont|Moreau|García|Garcia|Rodríguez|González|Fernández|López|"
    "Martínez|Sánchez|Pérez"
)
# Words that indicate a non-person entity, such as an organization or a place.
INSTITUTION_WORDS = (
    "The|New|United|National|General|Public|License|University|Institute|Company|Group|Bank|City|County|River|Street|"
    "Avenue|Road|Inc|Ltd"
)
STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Square|Terrace|Way"


@dataclass(frozen=True)
class Labeler:
    """A labeling function and its prior ``accuracy``. ``vote`` returns 1 (PII), -1 (not PII) or null (abstain)."""

    name: str
    accuracy: float
    vote: Callable[[Column], Column]


def _make_regex_voter(
    vote: int, field: str, patterns: Mapping[str, str]
) -> Callable[[Column], Column]:
    """Build a function that returns ``vote`` when a span's ``field`` matches the pattern for its kind.

    A key in ``patterns`` may list several space-separated kinds.
    """

    def vote_on_span(span: Column) -> Column:
        conditions = [
            span["kind"].isin(*kinds.split()) & span[field].rlike(pattern)
            for kinds, pattern in patterns.items()
        ]
        return F.coalesce(*[F.when(condition, vote) for condition in conditions])

    return vote_on_span


def _checksum_vote(span: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(span["value"], "^(.{4})(.*)", "$2$1"), F.lit(r"\w"), 0
    )
    is_valid = F.when(span["kind"].isin(*VALIDATED_KINDS), span["proven"])
    is_valid = is_valid.when(
        span["kind"] == "iban", F.aggregate(rotated, F.lit(0), update_mod97) == 1
    )
    return 2 * is_valid.cast("int") - 1


_STRICT_FORMATS = {
    "email": r"^[A-Za-z][^@]*@.*\.[A-Za-z]{2,}$",
    "card": r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$",
    "phone local_phone": r"^(?:\+1 )?(?:\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    "secret": r"^(?:AKIA[A-Z0-9]{16}$|gh[pousr]_|sk[-_]|xox[abp]-|AIza)",
}
_PLACEHOLDERS = {
    "email": r"(?i)^(?:no-?reply|info|support|admin)@",
    "ip": r"^(?:0|127|255)\.",
    "card local_phone national_id secret": r"^\W?(\w)(?:\1|\W)*+$|(?i:x{6}|example)",
}
_POSITIVE_CUES = {
    "email": r"\b(?:e-?mail|contact|write to)\b",
    "ip": r"\b(?:ip|client|logged in)\b",
    "card iban": r"\b(?:card|visa|mastercard|amex|account|iban|karte|konto|carte|tarjeta)\b",
    "phone local_phone": r"\b(?:call|phone|tel|mobile|fax|telefon|téléphone|teléfono)\b",
    "national_id": r"\b(?:ssn|social security)\b",
    "birth_date": r"\b(?:born|birth|birthday|dob|geboren|née? le|naci[dm]\w+)\b",
    "address": r"\b(?:address|lives? at|ship to|deliver to)\b",
    "secret": r"(?:token|secret|password|passwd|key|bearer)\W{1,12}$",
    "name": rf"\b(?:{SALUTATIONS.lower()}|name is|name:|signed by|regards,|sincerely,)\.?\s+$",
}
_NEGATIVE_CUES = {
    "ip": r"\b(?:version|release|section|build)\W{0,3}$",
    "card local_phone national_id": r"\b(?:isbn|order|invoice|serial|tracking|part)(?: no| number| id)?\W{0,3}$",
    "secret": r"\b(?:commit|sha\d*|md5|checksum|digest|uuid)\W{0,4}$|/$",
    "birth_date": r"\b(?:published|updated|posted|released|due)\b",
    "name": r"\b(?:the|in|at|under) $",
}
_GIVEN_NAME = rf"(?iu)^(?:{GIVEN_NAMES})[ ._@]"
_FAMILY_NAME = rf"(?iu)[ ._](?:{FAMILY_NAMES})(?:@|$)"
_PERSON_CONTEXT = r"^,? (?:said|wrote|was born|born|aged|lives)\b"

LABELERS = (
    Labeler("regex_checksum", 0.97, _checksum_vote),
    Labeler("regex_strict_form", 0.88, _make_regex_voter(1, "value", _STRICT_FORMATS)),
    Labeler("regex_placeholder", 0.9, _make_regex_voter(-1, "value", _PLACEHOLDERS)),
    Labeler(
        "gazetteer_given_name",
        0.85,
        _make_regex_voter(1, "value", {"name email": _GIVEN_NAME}),
    ),
    Labeler(
        "gazetteer_family_name",
        0.85,
        _make_regex_voter(1, "value", {"name email": _FAMILY_NAME}),
    ),
    Labeler(
        "gazetteer_institution",
        0.9,
        _make_regex_voter(-1, "value", {"name": rf"\b(?:{INSTITUTION_WORDS})\b"}),
    ),
    Labeler(
        "gazetteer_street",
        0.88,
        _make_regex_voter(1, "value", {"address": rf"\p{{L}} (?:{STREET_WORDS})\b"}),
    ),
    Labeler("context_cue", 0.92, _make_regex_voter(1, "before", _POSITIVE_CUES)),
    Labeler(
        "context_counter_cue", 0.85, _make_regex_voter(-1, "before", _NEGATIVE_CUES)
    ),
    Labeler(
        "context_person_follows",
        0.8,
        _make_regex_voter(1, "after", {"name": _PERSON_CONTEXT}),
    ),
)


def apply_labelers(span: Column) -> Column:
    """Return an array of every labeler's vote, with 0 for abstentions."""
    return F.array(*[F.coalesce(labeler.vote(span), F.lit(0)) for labeler in LABELERS])
