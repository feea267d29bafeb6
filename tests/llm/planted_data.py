"""Generate a corpus with PII at known offsets. All names, numbers and addresses are synthetic."""

from random import Random

from tests.llm.corpora import prose, words


def _random_digits(random: Random, pattern: str) -> str:
    return "".join(
        random.choice("2345678") if char == "#" else char for char in pattern
    )


def _random_word(random: Random) -> str:
    return "".join(words(random, 2))[:12].capitalize()


def _random_name(random: Random) -> str:
    return f"{_random_word(random)} {_random_word(random)}"


def _random_phone(random: Random) -> str:
    return _random_digits(
        random,
        random.choice(
            ["(###) ###-####", "###-###-####", "0# ## ## ## ##", "0## #######"]
        ),
    )


def _random_iban(random: Random) -> str:
    account = _random_digits(random, "#" * 18)
    return f"DE{98 - int(f'{account}131400') % 97:02}{account}"


def _random_date(random: Random) -> str:
    return _random_digits(
        random, random.choice(["0#/1#/19##", "1#.0#.19##", "19##-0#-2#"])
    )


def _random_address(random: Random) -> str:
    patterns = [
        "## {} Street",
        "### {} Drive",
        "{}weg ##",
        "## rue de {}",
        "Calle {} #",
    ]
    return _random_digits(random, random.choice(patterns)).format(_random_word(random))


def _random_email(random: Random) -> str:
    patterns = ["{} [at] {} [dot] org", "{} at {} dot com", "{}(at){}.net"]
    return random.choice(patterns).format(*_random_name(random).lower().split())


# Maps each PII type to a value generator and sentence templates. The generated names appear in no gazetteer.
PII_TEMPLATES = {
    "name": (
        _random_name,
        [
            "My name is {}.",
            "Dr. {} will see you.",
            "Dear Mrs. {}, thank you.",
            "Kind regards,\n{}",
            "Hello {}!",
        ]
        + [
            "Then came {}, 43, with a dog.",
            "Our colleague {} said so.",
            "Ich heiße {}.",
            "It was signed by {} today.",
        ],
    ),
    "phone": (
        _random_phone,
        ["Please call {} today.", "My phone number is {}.", "Tel: {}"],
    ),
    "email": (
        _random_email,
        [
            "Write to {} soon.",
            "Her email is {}, she says.",
            "You can reach me under {} now.",
        ],
    ),
    "ip": (
        lambda random: _random_digits(random, "2001:db8::#a#e:###:####"),
        ["The client {} left.", "Login from {} now."],
    ),
    "national_id": (
        lambda random: _random_digits(random, "1##-##-####"),
        ["Her SSN is {}.", "Social security number: {}"],
    ),
    "iban": (
        _random_iban,
        ["Transfer it to {} now.", "IBAN: {}", "It went to {} instead."],
    ),
    "birth_date": (
        _random_date,
        [
            "He was born on {} in a storm.",
            "Date of birth: {}",
            "Sie ist geboren am {}.",
        ],
    ),
    "address": (
        _random_address,
        [
            "She lives at {} with a cat.",
            "Please ship it to {}, Springfield, IL",
            "Address: {}",
        ],
    ),
}
HARD_NEGATIVE_TEMPLATES = [
    (
        _random_name,
        [
            "They met in {} last year.",
            "It is sold as the {} now.",
            "Try our new {} today.",
            "{} Bank is closed.",
        ],
    ),
    (_random_word, ["Dear Customer, try {}.", "Hello World is in {}."]),
    (
        lambda random: _random_digits(random, "#" * random.randint(7, 16)),
        ["Order {} has shipped.", "We counted {} of them."],
    ),
    (
        lambda random: _random_digits(random, "###-##-####"),
        ["Part {} is out of stock."],
    ),
    (lambda random: _random_digits(random, "1#:2#:3#"), ["It started at {} sharp."]),
    (
        lambda random: _random_digits(random, "XK" + "#" * 20),
        ["The tracking code is {}."],
    ),
    (_random_date, ["It was published on {}.", "The fair opens on {}."]),
    (lambda random: _random_word(random).lower(), ["Have a look at {}.txt first."]),
    (
        lambda random: f"{_random_digits(random, '#')} {_random_word(random)} Drive",
        ["The new model has a {} inside."],
    ),
]


def generate_pii_corpus(
    random: Random, num_documents: int
) -> tuple[list[str], set[tuple[str, int, int, int]]]:
    """Return texts with one PII value and two hard negatives each, plus the (type, doc ID, start, end) PII spans."""
    corpus, pii_spans = [], set()
    for doc_id, pii_type in enumerate(
        random.choices(["name", *PII_TEMPLATES], k=num_documents)
    ):
        make_value, pii_templates = PII_TEMPLATES[pii_type]
        negatives = [
            random.choice(templates).format(make_negative(random))
            for make_negative, templates in random.choices(HARD_NEGATIVE_TEMPLATES, k=2)
        ]
        prefix, suffix = random.choice(pii_templates).split("{}")
        left_context = f"{prose(random, 9)} {negatives[0]} {prose(random, 9)} {prefix}"
        value = make_value(random)
        corpus.append(
            f"{left_context}{value}{suffix}\n{prose(random, 9)} {negatives[1]}"
        )
        pii_spans.add(
            (pii_type, doc_id, len(left_context), len(left_context) + len(value))
        )
    return corpus, pii_spans
