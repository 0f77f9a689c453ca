"""PII entity types: the candidate regex for each, plus the validators and keywords used by the labeling functions.

Patterns use Java regex syntax. Quantifiers are possessive or bounded, and matching never restarts inside a run that
has just failed, so the patterns run in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one PII entity type.

    Candidates are matches of ``pattern`` in texts that pass the ``needs`` prefilter, which requires one of the listed
    substrings, or a digit for ``ANY_DIGIT``.

    If ``certain`` is set, a candidate is PII if and only if it passes the ``well_formed`` validator. Otherwise, the
    validator is one vote among several. Keyword lists are lowercase and whitespace-separated.
    """

    name: str
    pattern: str
    needs: tuple[str, ...] = ()
    certain: bool = False
    well_formed: Callable[[Column], Column] | None = None
    first_words: str = ""
    last_words: str = ""
    denying_words: str = ""
    cues_before: str = ""
    denials_before: str = ""
    cues_after: str = ""


ANY_DIGIT = ("0-9",)

# Common given names and surnames in English, German, French and Spanish.
_GIVEN_NAMES = """alice anna barbara bob carlos carmen charles daniel david elizabeth emily emma george james jane
    javier jennifer jessica john jose joseph juan julia karen klaus laura linda lucas luis maria marie mary michael
    olivia patricia paul peter pierre richard robert sarah sophie stefan susan thomas william wolfgang"""
_SURNAMES = """anderson becker bernard brown davis doe dubois dupont fernandez fischer garcia gonzalez hernandez jackson
    johnson jones lopez martin martinez meyer miller moore moreau müller rodriguez sanchez schmidt schneider smith
    taylor thompson wagner weber williams wilson"""
# Words indicating that a capitalised phrase names an object, organisation or location rather than a person.
_NON_PERSON_WORDS = """act association avenue bank city college company corporation county department foundation inc
    institute license ltd ministry museum new north park public republic river road school south states street the
    university"""
_STREET_TYPES = "alley ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
_EMAIL_TLDS = "com de edu es fr gov info io net org uk"
_EMAIL_CONTEXT_WORDS = "contact email mail mailto reach write"
_PHONE_CONTEXT_WORDS = "call cell dial fax mobile phone tel telefon telephone"
_NON_PHONE_CONTEXT_WORDS = (
    "article invoice isbn item order part serial sku tracking version"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    luhn_terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    passes_luhn = F.aggregate(luhn_terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_secret_key(value: Column) -> Column:
    """Return true for a known API key prefix, false if the value has no digits, and null (abstain) otherwise."""
    return F.when(value.rlike("^(AKIA|AIza|gh[pos]_|sk[-_]|xox[abp]-)"), True).when(
        ~value.rlike("[0-9]"), False
    )


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
        certain=True,
        well_formed=lambda value: F.lit(True),
        last_words=_EMAIL_TLDS,
        cues_before=_EMAIL_CONTEXT_WORDS,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=ANY_DIGIT,
        certain=True,
        well_formed=_is_ip,
        cues_before="address client host ip server",
        denials_before="build release section version",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=ANY_DIGIT,
        certain=True,
        well_formed=_is_card_number,
        cues_before="amex card credit debit mastercard visa",
        denials_before=_NON_PHONE_CONTEXT_WORDS,
        cues_after="cvc cvv exp expires",
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=("+",),
        certain=True,
        well_formed=lambda value: F.length(_extract_digits(value)).between(10, 15),
        cues_before=_PHONE_CONTEXT_WORDS,
        cues_after="ext extension",
    ),
    EntityType(
        "local_phone",
        r"(?=[(0-9])(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs=ANY_DIGIT,
        well_formed=lambda value: value.rlike(r"^\(?[2-9]"),
        cues_before=_PHONE_CONTEXT_WORDS,
        denials_before=_NON_PHONE_CONTEXT_WORDS,
        cues_after="ext extension",
    ),
    EntityType(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=("[at]", "(at)"),
        last_words=_EMAIL_TLDS,
        cues_before=_EMAIL_CONTEXT_WORDS,
    ),
    EntityType(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs=ANY_DIGIT,
        well_formed=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        cues_before="security social ssn",
        denials_before=_NON_PHONE_CONTEXT_WORDS,
    ),
    EntityType(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs=ANY_DIGIT,
        well_formed=_is_iban,
        first_words="at be ch de es fr gb ie it nl pl pt",
        cues_before="account iban konto transfer",
        denials_before=_NON_PHONE_CONTEXT_WORDS,
    ),
    EntityType(
        "birth_date",
        r"[0-9](?<![0-9]{2})(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        needs=ANY_DIGIT,
        cues_before="birth birthday born dob geboren nacimiento naissance",
    ),
    EntityType(
        "address",
        r"[0-9](?<![\w.-][0-9])[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        needs=ANY_DIGIT,
        last_words=_STREET_TYPES,
        cues_before="address lives living resides ship",
        cues_after="apartment apt flat suite",
    ),
    EntityType(
        "secret",
        r"[\w-]{20,}+",
        well_formed=_is_secret_key,
        cues_before="apikey bearer key passwd password secret token",
        denials_before="checksum commit hash sha uuid",
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++(?= \p{Lu})(?<!Contact|Dear|Dr|Hello|Herr|Hi|Frau|Mr|Mrs|Ms)"
        r"(?: \p{Lu}\p{Ll}++){1,2}+",
        first_words=_GIVEN_NAMES,
        last_words=_SURNAMES,
        denying_words=_NON_PERSON_WORDS,
        cues_before="dear dr frau herr madame monsieur mr mrs ms name patient regards señor señora sincerely",
        cues_after="aged born said says wrote",
    ),
)
