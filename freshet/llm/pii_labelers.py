"""Candidate PII span detection and the weak labelers that vote on each span.

Patterns use possessive quantifiers and only match from the start of a run of their characters. They
match the same spans as their plain forms, but in linear time and without recursion on any text.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 40

# Gazetteers and context words, in English, French, German and Spanish.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Ana Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen
    Catherine Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco
    François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia
    Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie Mary Matthew Michael
    Michel Miguel Mohammed Monika Nathalie Nicolas Patricia Paul Pedro Peter Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
IMPERSONAL_WORDS = """
    Agency Airport Bank College Company Corporation Department Foundation Gmbh Hospital Hotel Inc
    Institute License Ltd Ministry Museum Saint San School Universidad Universität Université
    University"""
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Terrace"
)
MAIL_PROVIDERS = "gmail gmx hotmail icloud orange outlook protonmail yahoo"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
NAME_CUES = "contact dear dr frau herr madame miss monsieur mr mrs ms name prof señor señora signed"
MAIL_CUES = "contact correo courriel email mail write"
PHONE_CUES = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
ACCOUNT_CUES = (
    "account card carte compte cuenta iban karte konto mastercard tarjeta visa"
)
SECRET_CUES = "apikey bearer contraseña key passwd password passwort pwd secret token"
NEGATIVE_CUES = (
    "build checksum commit digest invoice isbn md5 order sha1 sha256 sku version"
)


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"


def _left_context_pattern(words: str) -> str:
    """Build a regex for a left context ending in one of ``words`` plus up to two short words."""
    return rf"(?iu){_whole_word_pattern(words)}(?:\W{{1,4}}+\p{{L}}{{1,6}}+){{0,2}}\W{{0,5}}\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index_from_right % 2 == 1, doubled).otherwise(digit.cast("int"))

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN check digits: the rotated number modulo 97 must equal 1."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _always_false(_: Column) -> Column:
    return F.lit(False)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII and its detection rules.

    ``pattern`` finds non-overlapping candidate spans, leftmost first. ``well_formed``, ``listed``
    and ``cues`` are its regex, gazetteer and context labelers. A span of a ``base`` kind is PII if
    and only if it is well formed; the trained classifier decides for the remaining kinds.
    Texts that don't match :data:`_MARKER_PATTERN` are only scanned for ``in_prose`` kinds.
    """

    name: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] = _always_false
    listed: Callable[[Column], Column] = _always_false
    base: bool = False
    in_prose: bool = False

    @property
    def votes(self) -> list[int]:
        """The :data:`VOTES` of the labelers, with 0 for those this kind does not define."""
        return [
            0 if getattr(self, name, None) is _always_false else vote
            for name, vote in VOTES.items()
        ]


_MARKER_PATTERN = r"[0-9@=:_(\[]"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        MAIL_CUES,
        well_formed=lambda _: F.lit(True),
        listed=_matches(_whole_word_pattern(MAIL_PROVIDERS)),
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "address client host ip server",
        well_formed=_is_ip_address,
        base=True,
    ),
    PiiKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", ACCOUNT_CUES, _is_card_number, base=True
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        PHONE_CUES,
        well_formed=lambda value: F.length(_extract_digits(value)).between(10, 15),
        base=True,
    ),
    PiiKind(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+"
        r"(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{1,63}+){1,4}+",
        MAIL_CUES,
        well_formed=_matches(r"\W[a-z]{2,6}\z"),
        listed=_matches(_whole_word_pattern(MAIL_PROVIDERS)),
    ),
    PiiKind(
        "dial",
        r"(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        PHONE_CUES,
        well_formed=_matches(r"^[+(]|^[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1"),
    ),
    PiiKind(
        "account",
        r"(?<![0-9])(?:[0-9]{8,19}+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        ACCOUNT_CUES,
        well_formed=_is_card_number,
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ACCOUNT_CUES,
        well_formed=_is_iban,
    ),
    PiiKind(
        "identity",
        r"\b(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}|[0-9]{8}[A-Z])\b",
        "ausweis dni id licence pasaporte passeport passport security ssn",
        well_formed=_matches(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    PiiKind(
        "birthdate",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "birth birthday born dob geboren nacida nacido né née",
    ),
    PiiKind(
        "address",
        r"(?<![0-9.])[0-9]{1,5}+(?: \p{Lu}\p{Ll}{1,20}+){2,4}+",
        "address adresse dirección lives living resides",
        listed=_matches(_whole_word_pattern(STREET_WORDS)),
    ),
    PiiKind(
        "secret",
        rf"(?<![\w-])(?:{_alternation_pattern(KEY_PREFIXES)}[\w-]{{16,}}+"
        r"""|(?<=[=:] ?["']?|Bearer )[^\s"',;/=:][^\s"',;]{5,}+)""",
        SECRET_CUES,
        well_formed=_matches(
            r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[\w+/=-]{16,}+\z"
        ),
        listed=_matches(f"^{_alternation_pattern(KEY_PREFIXES)}"),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?iu:{_alternation_pattern(NAME_CUES)}))"
        r"(?: \p{Lu}\.)?+(?: \p{Lu}\p{Ll}++){1,2}+",
        NAME_CUES,
        well_formed=_matches(r" \p{Lu}\. "),
        listed=_matches(_whole_word_pattern(GIVEN_NAMES)),
        in_prose=True,
    ),
)

# Negative labelers shared by all kinds, as patterns on a span's text or its surrounding context.
_NEGATIVE_LABELERS = {
    "placeholder": (
        "value",
        r"(?i)([a-z*])\1{5}|changeme|^(\d)(?:\W?\2)++\z|^(\p{L}++) \3\b",
    ),
    "impersonal": ("value", _whole_word_pattern(IMPERSONAL_WORDS)),
    "counter_cue": ("before", _left_context_pattern(NEGATIVE_CUES)),
    "inside_token": ("before", r"[\w/-]\z"),
}
# These features don't vote. They are only inputs to the final classifier.
_FEATURE_PATTERNS = {
    "assigned": ("before", r"""[=:] ?["']?\z"""),
    "starts_sentence": ("before", r"(?:\A|\n|[.!?] )\z"),
    "ends_clause": ("after", r"\A(?:[.,;\n]|\z)"),
    "has_separators": ("value", r"[ .-]"),
    "long": ("value", r"\A.{16}"),
}

#: Each labeler's vote when it fires on a span: 1 for PII, -1 for not PII.
VOTES = {"well_formed": 1, "listed": 1, "cue": 1} | dict.fromkeys(
    _NEGATIVE_LABELERS, -1
)
#: The bits of a candidate's ``signals`` bitmask, least significant first.
SIGNALS = (*VOTES, *_FEATURE_PATTERNS)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans as structs of ``start``, ``kind``, ``end`` and ``signals``.

    Offsets are in code points, zero-based and end-exclusive. ``kind`` indexes :data:`PII_KINDS`.
    """

    def find_matches(bound_text: Column) -> Column:
        def match_kinds(in_prose: bool) -> Column:
            kind_ids = [
                kind_id
                for kind_id, kind in enumerate(PII_KINDS)
                if kind.in_prose == in_prose
            ]
            return F.concat(
                *[_find_kind_matches(kind_id, bound_text) for kind_id in kind_ids]
            )

        non_prose = F.when(
            bound_text.rlike(_MARKER_PATTERN), match_kinds(False)
        ).otherwise(F.array())
        return F.concat(non_prose, match_kinds(True))

    def build_candidate(match: Column) -> Column:
        patterns = _NEGATIVE_LABELERS | _FEATURE_PATTERNS
        signals = [
            (
                match[patterns[name][0]].rlike(patterns[name][1])
                if name in patterns
                else match[name]
            )
            for name in SIGNALS
        ]
        bits = [
            F.shiftleft(signal.cast("int"), bit) for bit, signal in enumerate(signals)
        ]
        span_fields = [match[name].alias(name) for name in ("start", "kind", "end")]
        return F.struct(*span_fields, reduce(operator.add, bits).alias("signals"))

    return F.transform(let(text, find_matches), build_candidate)


def _find_kind_matches(kind_id: int, text: Column) -> Column:
    """Return the matches of one PII kind with their contexts and kind-specific labeler votes.

    Spark does not expose match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them. The gaps also provide the contexts.
    """
    kind = PII_KINDS[kind_id]

    def build_matches(values: Column, gaps: Column, ends: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            left_context = F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS)
            return F.struct(
                (ends[index] - F.length(value)).alias("start"),
                F.lit(kind_id).alias("kind"),
                ends[index].alias("end"),
                value.alias("value"),
                left_context.alias("before"),
                F.substring(gaps[index + 1], 1, 1).alias("after"),
                kind.well_formed(value).alias("well_formed"),
                kind.listed(value).alias("listed"),
                left_context.rlike(_left_context_pattern(kind.cues)).alias("cue"),
            )

        return F.transform(values, build_match)

    def with_gaps(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_matches(values, gaps, ends),
        )

    def with_values(values: Column) -> Column:
        matches = let(F.split(text, kind.pattern), lambda gaps: with_gaps(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), with_values)
