"""PII candidate span extraction, and the noisy labeling functions that vote on the candidates.

A labeler takes a candidate and returns 1 (PII), -1 (not PII) or 0 (abstain). There are three families: formats and
checksums, gazetteers, and context keywords. No single labeler has to be reliable; see :mod:`tallywright.llm.pii`.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from string import ascii_letters, digits

CONTEXT_CHARS = 40
BASE_KINDS = ("email", "ip", "card", "phone")

# Common English, German, French and Spanish given names and surnames.
GIVEN_NAMES = """
    alice amanda andrew anna antonio barbara bob carlos carmen charles christopher claire daniel david elizabeth emily
    emma francisco françois george hans helen isabel james jane javier jean jennifer jessica john jose josé joseph juan
    julia jürgen karen klaus laura linda lisa lucia luis manuel margaret maria marie maría mary matthew michael michel
    miguel monika nathalie nicolas olivia patricia paul peter petra philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fernández fischer garcia garcía gomez
    gonzalez gonzález harris hernandez hoffmann jackson johnson jones laurent lee lefebvre leroy lewis lopez lópez
    martin martinez martínez meyer miller moore moreau müller perez pérez petit robinson rodriguez rodríguez sanchez
    sánchez schmidt schneider schulz smith taylor thompson wagner walker weber williams wilson
"""
# Words indicating that a capitalised pair is a place, an organisation or a document, or not a name at all.
NON_NAME_WORDS = """
    airport avenue bank center city college company corporation county dear doctor dr foundation general hall hello herr
    frau hospital hotel inc institute license ltd madame monsieur mr mrs ms museum national new park public road saint
    san school señor señora station street the united university
"""
# Cues that directly precede a name. Short titles may end with a period.
SHORT_TITLES = "Mr Mrs Ms Mx Dr Dra Prof Rev Mme Mlle Sr Sra Srta".split()
TITLES = "Miss Sir Doctor Professor Judge Herr Herrn Frau Monsieur Madame Señor Señora".split()
GREETINGS = (
    "Dear Hello Hi Liebe Lieber Hallo Chère Bonjour Estimado Estimada Hola".split()
)
INTRODUCTIONS = [
    "name is",
    "name was",
    "name:",
    "signed by",
    "Name ist",
    "heiße",
    "m'appelle",
    "llamo",
    "nombre es",
]
SIGN_OFFS = (
    "regards, sincerely, faithfully, signed, Grüßen, cordialement, atentamente,".split()
)
GENERIC_ADDRESSEES = "all colleague colleagues customer everyone friend friends madam member reader team there user world".split()
NAME_PARTICLES = "al bin da de del der di dos du ibn van von".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo"
STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Place|Way|Terrace"
STREET_SUFFIXES = "straße|strasse|weg|platz|allee|gasse"
STREET_PREFIXES = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida|[Pp]laza"


class Candidate:
    """A text span, with offsets in code points, its words and its context. ``base`` is true if it passes its fixed rule."""

    def __init__(self, kind: str, text: str, start: int, end: int, base: bool = False):
        self.kind = kind
        self.start = start
        self.end = end
        self.base = base
        self.before = text[max(start - CONTEXT_CHARS, 0) : start]
        self.value = text[start:end]
        self.after = text[end : end + CONTEXT_CHARS]
        self.words, self.words_before = extract_words(self.value), extract_words(
            self.before
        )


# Prior vote distribution of a labeler. The rows are false and true candidates; the columns are the votes 0, 1 and -1,
# so a vote can be used directly as an index. Most labelers vote often. Weak positive and strong negative labelers rarely
# vote, so their abstentions carry little information. Strong positive labelers rarely vote and have very high precision.
VotePrior = tuple[tuple[float, float, float], tuple[float, float, float]]
DEFAULT_PRIOR: VotePrior = (0.60, 0.05, 0.35), (0.45, 0.50, 0.05)
WEAK_POSITIVE_PRIOR: VotePrior = (0.98, 0.01, 0.01), (0.79, 0.20, 0.01)
STRONG_NEGATIVE_PRIOR: VotePrior = (0.69, 0.01, 0.30), (0.985, 0.01, 0.005)
STRONG_POSITIVE_PRIOR: VotePrior = (0.9895, 0.0005, 0.01), (0.74, 0.25, 0.01)

LabelingFunction = Callable[[Candidate], int]


@dataclass(frozen=True)
class Labeler:
    vote: LabelingFunction
    belief: VotePrior = DEFAULT_PRIOR


_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile("[^0-9]+")


def extract_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _passes_luhn(value: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) and len(value) >= 10
    except ValueError:
        return False


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _make_digit_count_check(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _always_false(_: str) -> bool:
    return False


_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_ALONE = r"(?<![\w.+-])"
_ENDS = r"(?![\w]|[.-][0-9])"

_UPPER, _LOWER = (
    "".join(filter(predicate, map(chr, range(0x180))))
    for predicate in (str.isupper, str.islower)
)

PatternRule = tuple[str, re.Pattern, Callable[[str], bool], Callable[[str], bool]]


def _make_rule(
    kind: str,
    pattern: str,
    is_candidate: Callable = bool,
    is_base: Callable = _always_false,
) -> PatternRule:
    """Build a rule from a regex and two predicates: whether a match is a candidate, and whether it is a base span."""
    return kind, re.compile(pattern), is_candidate, is_base


# Prefilter: every match of a numeric rule lies within such a sequence, except for a leading "+" or "(".
_NUMERIC_SEQUENCE = re.compile("[0-9][0-9 ()./+-]{3,}[0-9]")
_NUMERIC_RULES = (
    _make_rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_base=_is_ipv4),
    _make_rule(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _make_digit_count_check(13, 19),
        lambda v: len(_extract_digits(v)) >= 14 and _passes_luhn(v),
    ),
    _make_rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_check(7, 15),
        _make_digit_count_check(10, 15),
    ),
    _make_rule(
        "phone",
        rf"{_ALONE}\(?[0-9]{{2,5}}\)?(?:[ ./-]?[0-9]){{4,9}}+{_ENDS}",
        _make_digit_count_check(7, 12),
    ),
    _make_rule(
        "national_id", rf"{_ALONE}[0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}}{_ENDS}"
    ),
    _make_rule(
        "birth_date", rf"{_ALONE}[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{2,4}}{_ENDS}"
    ),
)
# Rules that also match letters, each mapped to a cheap prefilter that a line must pass to contain a match.
_ALPHANUMERIC_RULES = {
    _make_rule(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ): re.compile(":[0-9A-Fa-f]{0,4}:"),
    _make_rule(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ): re.compile("[0-9](?<=[A-Z].)"),
    _make_rule(
        "address", rf"\b[0-9]{{1,5}}(?: {_NAME}){{1,3}} (?:{STREET_WORDS})\b"
    ): re.compile(rf"(?:{STREET_WORDS})\b"),
    _make_rule(
        "address", rf"\b{_NAME}(?:{STREET_SUFFIXES}) [0-9]{{1,4}}[a-z]?\b"
    ): re.compile("[0-9](?<=[ßset][egz] .)"),
    _make_rule(
        "address",
        rf"\b(?:[0-9]{{1,4}},? )?(?:{STREET_PREFIXES})(?: d[eu][ls]?| la)*(?: {_NAME}){{1,3}}(?:,? [0-9]{{1,4}}\b)?",
        _make_digit_count_check(1, 8),
    ): re.compile(" (?<=ue |rd |le |da |za )[dlA-ZÀ-Þ]"),
}
_DIGIT_TO_LINE_END = re.compile("[0-9].*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_OBFUSCATED_EMAIL = re.compile(
    rf"{_ALONE}[\w.+-]{{1,64}}+(?: ?[\[(]at[\])] ?| at )[\w-]{{1,63}}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z]{{2,63}}+)+"
)
_OBFUSCATED_EMAIL_PREFILTER = re.compile(
    r"at(?<=[ \[(]at)[\]) ] ?[\w-]{1,63}+(?: ?[\[(]dot| dot |\.[a-z])"
)

_TITLE_CUES = [
    f"{title} "
    for title in (
        *TITLES,
        *SHORT_TITLES,
        *(f"{short_title}." for short_title in SHORT_TITLES),
    )
]
_SALUTATION_CUES = [f"{cue} " for cue in (*GREETINGS, *INTRODUCTIONS, *SIGN_OFFS)] + [
    f"{cue}\n" for cue in SIGN_OFFS
]
_SALUTATION_CUES += [cue.capitalize() for cue in _SALUTATION_CUES if cue.islower()]
_NAME_CUES = tuple(sorted(_TITLE_CUES + _SALUTATION_CUES, key=len))
_NAME_PREFIXES = frozenset((*TITLES, *SHORT_TITLES, *GREETINGS))
_CUE_LOOKBEHIND = "|".join(
    f"(?<=(?:{'|'.join(map(re.escape, cues))}).)"
    for _, cues in groupby(_NAME_CUES, len)
)
_NAME_WORD_SUFFIX = (
    rf"(?:['’][{_UPPER}])?[{_LOWER}]{{1,20}}+(?:-?[{_UPPER}][{_LOWER}]{{1,20}}+)?(?!\w)"
)
_NAME_WORD = re.compile(f"[{_UPPER}]{_NAME_WORD_SUFFIX}")
_NEXT_WORD = rf" (?:[{_UPPER}]\. |(?:(?:{'|'.join(NAME_PARTICLES)}) ){{1,2}})?{_NAME_WORD.pattern}"
# Matches two or more capitalised words, or a single one after a cue.
_CAPITALISED_SEQUENCE = re.compile(
    rf"[{_UPPER}](?<!\w.)(?:{_NAME_WORD_SUFFIX}(?:{_NEXT_WORD})++|(?:{_CUE_LOOKBEHIND}){_NAME_WORD_SUFFIX})"
)
MAX_NAME_WORDS = 4


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield every potential PII span in the full text, in linear time."""
    yield from _find_emails(text)
    for line_tail in _DIGIT_TO_LINE_END.finditer(text):
        for sequence in _NUMERIC_SEQUENCE.finditer(text, *line_tail.span()):
            yield from _matches(
                _NUMERIC_RULES, text, sequence.start() - 1, sequence.end() + 2
            )
        line_span = text.rfind("\n", 0, line_tail.start()) + 1, line_tail.end()
        yield from _matches(
            [
                rule
                for rule, prefilter in _ALPHANUMERIC_RULES.items()
                if prefilter.search(text, *line_span)
            ],
            text,
            *line_span,
        )
    if _OBFUSCATED_EMAIL_PREFILTER.search(text):
        yield from (
            Candidate("email", text, *match.span())
            for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    for capitalised_match in _CAPITALISED_SEQUENCE.finditer(text):
        yield from (
            Candidate("name", text, *span)
            for span in _find_name_spans(text, capitalised_match)
        )


def _matches(
    rules: Iterable[PatternRule], text: str, start: int, end: int
) -> Iterator[Candidate]:
    for kind, pattern, is_candidate, is_base in rules:
        for match in pattern.finditer(text, start, end):
            if is_candidate(match[0]):
                yield Candidate(kind, text, *match.span(), is_base(match[0]))


def _find_name_spans(
    text: str, capitalised_match: re.Match
) -> Iterator[tuple[int, int]]:
    """Yield the possible name spans in a sequence of capitalised words.

    After a cue, the name includes all following words, up to ``MAX_NAME_WORDS``. Without a cue, as in "Ask Jane Doe",
    any adjacent pair of words may also be the name.
    """
    for is_prefix, group in groupby(
        _NAME_WORD.finditer(text, *capitalised_match.span()),
        lambda word: word[0] in _NAME_PREFIXES,
    ):
        words = list(group)
        if is_prefix:
            continue
        follows_cue = text.endswith(_NAME_CUES, 0, words[0].start())
        if follows_cue or 2 < len(words) <= MAX_NAME_WORDS:
            yield words[0].start(), words[:MAX_NAME_WORDS][-1].end()
        pairs = pairwise(words[MAX_NAME_WORDS if follows_cue else 0 :])
        yield from (
            (first.start(), second.end())
            for first, second in pairs
            if first[0] != second[0]
        )


def _find_emails(text: str) -> Iterator[Candidate]:
    """Yield leftmost non-overlapping email addresses, scanning outwards from ``@`` to avoid backtracking on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Candidate("email", text, start, domain.end(), base=True)
        search_start = domain.end() if start < domain.start() else domain.start()


def _make_validation_labeler(validator: Callable[[str], object]) -> Labeler:
    return Labeler(lambda candidate: 1 if validator(candidate.value) else -1)


def _make_regex_labeler(
    pattern: str,
    attribute: str = "value",
    otherwise: int = 0,
    belief: VotePrior = DEFAULT_PRIOR,
) -> Labeler:
    compiled = re.compile(pattern)
    return Labeler(
        lambda candidate: (
            1 if compiled.search(getattr(candidate, attribute)) else otherwise
        ),
        belief,
    )


def _make_gazetteer_labeler(
    entries: str, word_slice: slice = slice(None), belief: VotePrior = DEFAULT_PRIOR
) -> Labeler:
    gazetteer = frozenset(entries.split())
    vote = -1 if belief == STRONG_NEGATIVE_PRIOR else 1
    return Labeler(
        lambda candidate: (
            0 if gazetteer.isdisjoint(candidate.words[word_slice]) else vote
        ),
        belief,
    )


def _make_context_labeler(
    positive_keywords: str,
    negative_keywords: str = "",
    reach: int = 4,
    belief: VotePrior = DEFAULT_PRIOR,
) -> Labeler:
    """Build a labeler that votes according to the nearest keyword among the preceding ``reach`` words."""
    keyword_votes = dict.fromkeys(positive_keywords.split(), 1) | dict.fromkeys(
        negative_keywords.split(), -1
    )
    return Labeler(
        lambda candidate: next(
            filter(
                None, map(keyword_votes.get, candidate.words_before[: -reach - 1 : -1])
            ),
            0,
        ),
        belief,
    )


def _make_followed_by_labeler(
    pattern: str, belief: VotePrior = WEAK_POSITIVE_PRIOR
) -> Labeler:
    return _make_regex_labeler(f"^(?:{pattern})", "after", belief=belief)


def _make_preceded_by_labeler(cues: list[str]) -> Labeler:
    suffixes = tuple(cues)
    return Labeler(
        lambda candidate: int(
            candidate.before.endswith(suffixes)
            and candidate.words[-1] not in GENERIC_ADDRESSEES
        ),
        STRONG_POSITIVE_PRIOR,
    )


_NON_PII_NUMBER_KEYWORDS = (
    "build invoice isbn item order part release serial sku tracking version"
)

LABELERS: dict[str, tuple[Labeler, ...]] = {
    "email": (
        _make_regex_labeler(
            r"@|[\[(](?:at|dot)[\])]| dot (?:com|org|net|edu|de|fr|es)$"
        ),
        _make_gazetteer_labeler(MAIL_PROVIDERS, slice(1, None), WEAK_POSITIVE_PRIOR),
        _make_context_labeler("contact correo courriel email mail reach write"),
    ),
    "ip": (
        _make_validation_labeler(
            lambda value: _is_ipv6(value) if ":" in value else _is_ipv4(value)
        ),
        _make_regex_labeler(r"(?i)^(?:10\.|172\.|192\.168\.|2[0-9a-f]{3}:|fe80:)"),
        _make_context_labeler(
            "address client host ip login server", _NON_PII_NUMBER_KEYWORDS
        ),
    ),
    "card": (
        _make_validation_labeler(_passes_luhn),
        _make_regex_labeler("^(?:4|5[1-5]|2[2-7]|3[04-8]|6[025])", otherwise=-1),
        _make_context_labeler(
            "amex card carte credit karte kreditkarte mastercard tarjeta visa",
            _NON_PII_NUMBER_KEYWORDS,
        ),
    ),
    "phone": (
        _make_regex_labeler(
            r"^(?:\+.{10,}|(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4})$"
        ),
        _make_regex_labeler(
            r"^(?:\+(?:1|33|34|44|49)|\(?0[1-9]\d{0,3}[ )/](?!\d\d?/))"
        ),
        _make_context_labeler(
            "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone",
            _NON_PII_NUMBER_KEYWORDS,
        ),
    ),
    "national_id": (
        _make_regex_labeler(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$"),
        _make_context_labeler(
            "insurance passport security ssn taxpayer", _NON_PII_NUMBER_KEYWORDS
        ),
    ),
    "iban": (
        _make_validation_labeler(_passes_mod_97),
        _make_regex_labeler("^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)"),
        _make_context_labeler(
            "account compte cuenta iban konto transfer", _NON_PII_NUMBER_KEYWORDS
        ),
    ),
    "birth_date": (
        _make_context_labeler(
            "birth birthday born dob geboren nacida nacido nacimiento naissance née",
            belief=STRONG_POSITIVE_PRIOR,
        ),
        _make_context_labeler(
            "", "posted published updated", belief=STRONG_NEGATIVE_PRIOR
        ),
    ),
    "address": (
        _make_followed_by_labeler(
            rf",? (?:\d{{5}} {_NAME}|{_NAME}(?: {_NAME})?,? [A-Z]{{2}}\b|(?:Apt|Flat|Suite)\b)"
        ),
        _make_gazetteer_labeler(
            "avenida avenue boulevard calle lane road rue street terrace",
            belief=WEAK_POSITIVE_PRIOR,
        ),
        _make_context_labeler(
            "address adresse dirección habite live lived lives ship vive wohnt",
            belief=WEAK_POSITIVE_PRIOR,
        ),
    ),
    "name": (
        _make_preceded_by_labeler(_TITLE_CUES),
        _make_preceded_by_labeler(_SALUTATION_CUES),
        _make_followed_by_labeler(
            r", (?:aged )?[1-9][0-9],| \((?:born|née) |,? (?:Jr|PhD|MD)\b| was born\b",
            STRONG_POSITIVE_PRIOR,
        ),
        _make_followed_by_labeler(
            r", who| said| says| wrote| told| asked| replied| sagte| a dit| dijo| <\S+@"
        ),
        _make_context_labeler(
            "attn author brother colleague contact friend named patient said says sister",
            reach=1,
            belief=WEAK_POSITIVE_PRIOR,
        ),
        _make_regex_labeler(r" \w\. ", belief=WEAK_POSITIVE_PRIOR),
        _make_gazetteer_labeler(GIVEN_NAMES, slice(1), WEAK_POSITIVE_PRIOR),
        _make_gazetteer_labeler(SURNAMES, slice(-1, None), WEAK_POSITIVE_PRIOR),
        _make_gazetteer_labeler(NON_NAME_WORDS, belief=STRONG_NEGATIVE_PRIOR),
        _make_context_labeler(
            "", "a an at in near the this", reach=1, belief=STRONG_NEGATIVE_PRIOR
        ),
    ),
}
