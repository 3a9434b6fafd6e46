"""Regex-based generators of candidate PII spans.

Every pattern runs in linear time and constant stack depth on any text: unbounded repetitions are
possessive or over one character class, and a match cannot start in the middle of a failed run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.documents import doc_key, text
from assaylake.llm.pii.checksums import extract_digits, passes_luhn

CONTEXT_LENGTH = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one `kind` of PII, with an optional validator.

    If `test` is set, matches that pass it are marked `certain` and the rest are dropped.
    Otherwise, every match is a candidate for the model to score.
    """

    kind: str
    pattern: str
    test: Callable[[Column], Column] | None = None


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.when(F.length(extract_digits(value)).between(14, 19), passes_luhn(value))


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_UNICODE_LOCAL_PART_CHAR = r"[\p{L}0-9._%+-]"
_AT = r"(?: ?@ ?| ?[(\[]at[)\]] ?)"
_DOT = r"(?:\.| ?[(\[]dot[)\]] ?)"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
    # Obfuscated, spaced or non-ASCII email addresses.
    CandidateGenerator(
        "email",
        rf"(?<!{_UNICODE_LOCAL_PART_CHAR}){_UNICODE_LOCAL_PART_CHAR}++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++",
    ),
    # IPv6 addresses.
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?![\w:])"
    ),
    # Card and phone numbers in other digit groupings, including those adjacent to other numbers.
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{1,4}[ .-])"
        r"[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<!\w)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    ),
    # Long tokens that contain a digit, and values in key-value assignments.
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;/]{6,}(?<!\.)"""),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Prefilter: every pattern needs one of these characters, so a text without any is scanned only once.
_ANY_TRIGGER = r"[0-9@=:(\[]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each generator's leftmost non-overlapping matches in each distinct `doc`.

    Each match has a `kind`, a `start` and exclusive `end` in code points, a `value`, the context
    `before` and `after` it (stopping at the adjacent match), and a `certain` flag.
    """
    generator_results = (
        docs.select(doc_key(), text())
        .filter(F.col("text").rlike(_ANY_TRIGGER))
        .select(
            "doc",
            F.posexplode(F.array(*map(_find_matches, GENERATORS))).alias(
                "generator", "found"
            ),
        )
    )
    gaps = F.col("found.gaps")
    matches_with_context = F.arrays_zip(
        F.col("found.matches").alias("value"),
        gaps.alias("before"),
        F.slice(gaps, 2, F.size(gaps)).alias("after"),
    )
    matches = (
        generator_results.select(
            "doc",
            "generator",
            F.posexplode(matches_with_context).alias("number", "match"),
        )
        .filter(F.col("match.value").isNotNull())
        .select(
            "doc",
            "generator",
            "number",
            "match.value",
            (F.length("match.before") + F.length("match.value")).alias("advance"),
            F.right("match.before", F.lit(CONTEXT_LENGTH)).alias("before"),
            F.left("match.after", F.lit(CONTEXT_LENGTH)).alias("after"),
        )
        .repartition("doc")
        .distinct()
    )
    generator = F.col("generator")
    value = F.col("value")
    end = F.sum("advance").over(
        Window.partitionBy("doc", "generator").orderBy("number")
    )
    validators = {i: gen.test for i, gen in enumerate(GENERATORS) if gen.test}
    is_valid = F.coalesce(
        *(F.when(generator == i, validate(value)) for i, validate in validators.items())
    )
    return (
        matches.withColumns({"end": end, "certain": generator.isin(*validators)})
        .filter(~F.col("certain") | is_valid)
        .select(
            "doc",
            F.lit([gen.kind for gen in GENERATORS])[generator].alias("kind"),
            (F.col("end") - F.length(value)).alias("start"),
            *("end", "value", "before", "after", "certain"),
        )
    )


def _find_matches(generator: CandidateGenerator) -> Column:
    """Return a pattern's `matches` and the surrounding `gaps`, whose lengths give the offsets."""
    matches = F.regexp_extract_all("text", F.lit(generator.pattern), 0)
    gaps = F.split("text", generator.pattern)
    result = F.struct(matches.alias("matches"), gaps.alias("gaps"))
    return F.when(F.col("text").rlike(generator.pattern), result)
