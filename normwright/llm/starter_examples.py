"""Synthetic labeled texts for training the PII tagger when no annotated data is available.

Each text mentions a name, secret or identifier once with a cue and may repeat it without one. Place names, order
numbers and checksums appear in the same contexts as hard negatives and never have a cue, so only the link between
mentions distinguishes them from PII.
"""

import random
from string import ascii_letters, digits

from normwright.llm.identifiers import Span, luhn_remainder

# Cue words that precede a person's name or a credential.
NAME_CUES = (
    "Mr.",
    "Mr",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Dr",
    "Prof.",
    "Dear",
    "Herr",
    "Frau",
    "Madame",
    "Señor",
    "my name is",
)
SECRET_CUES = (
    "token",
    "api_key",
    "secret",
    "password",
    "passwd",
    "ACCESS_TOKEN",
    "SECRET_KEY",
)

_ASSIGNMENT_DELIMITERS = (
    (' = "', '"'),
    ("=", ""),
    (": ", ""),
    ('": "', '"'),
    (" = '", "'"),
    (" = ", ""),
    ('="', '"'),
)
_FILLER_WORDS = "a about and as at by for from had in is it later near of on said saw that the then to was we with".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]

# A text segment and its PII kind, or None if it is unlabeled.
LabeledSegment = tuple[str, str | None]
Example = tuple[str, list[Span]]


def generate_starter_examples(count: int = 360, seed: int = 0) -> list[Example]:
    """Generate `count` texts with their PII spans. Identifiers that are detected by rules are left unlabeled."""
    rng = random.Random(seed)
    generators = (
        _generate_name_mentions,
        _generate_name_mentions,
        _generate_name_mentions,
        _generate_secret_mentions,
        _generate_secret_mentions,
        _generate_account_mentions,
        _generate_number_mentions,
    )
    return [
        _compose_example(
            rng, generators[i % len(generators)](rng) + _generate_hard_negatives(rng)
        )
        for i in range(count)
    ]


def _compose_example(
    chance: random.Random, mentions: list[list[LabeledSegment]]
) -> Example:
    text, spans = "", []
    for mention in chance.sample(mentions, len(mentions)):
        words_before, words_after = (
            chance.choices(_FILLER_WORDS, k=chance.choice([0, 2, 3, 4]))
            for _ in range(2)
        )
        prefix = "".join(f"{word} " for word in words_before)
        text += prefix.capitalize() if chance.random() < 0.2 else prefix
        for segment, kind in mention:
            spans += [Span(kind, len(text), len(text) + len(segment))] if kind else []
            text += segment
        text += "".join(f" {word}" for word in words_after) + chance.choice(
            [". ", ". ", ".\n", ", "]
        )
    return text, spans


def _generate_name_mentions(chance: random.Random) -> list[list[LabeledSegment]]:
    name_parts = [
        _random_word(chance).capitalize() for _ in range(chance.randint(1, 2))
    ]
    variants = [" ".join(name_parts), name_parts[-1], name_parts[-1], name_parts[0]]
    repeat_mentions = [
        [(chance.choice(variants), "name")]
        for _ in range(chance.choice([0, 0, 1, 1, 2, 4, 10]))
    ]
    return [
        [(f"{chance.choice(NAME_CUES)} ", None), (variants[0], "name")],
        *repeat_mentions,
    ]


def _generate_secret_mentions(chance: random.Random) -> list[list[LabeledSegment]]:
    secret, (opening, closing) = _random_token(chance), chance.choice(
        _ASSIGNMENT_DELIMITERS
    )
    assignment = [
        (chance.choice(SECRET_CUES) + opening, None),
        (secret, "secret"),
        (closing, None),
    ]
    return [assignment, *[[(secret, "secret")]] * chance.choice([0, 0, 1, 3])]


def _generate_account_mentions(chance: random.Random) -> list[list[LabeledSegment]]:
    username = _random_word(chance) + _random_digits(chance, 2)
    return [
        [(f"{username}@{_random_word(chance)}.example", None)],
        *[[(username, "account")]] * chance.randint(0, 3),
    ]


def _generate_number_mentions(chance: random.Random) -> list[list[LabeledSegment]]:
    base_digits = _random_digits(chance, 15)
    card_number = base_digits + str(-luhn_remainder(base_digits + "0") % 10)
    number = chance.choice(
        [
            " ".join(card_number[i : i + 4] for i in range(0, 16, 4)),
            f"+1 ({base_digits[:3]}) 555-{base_digits[-4:]}",
        ]
    )
    return [
        [(f"{number} is", None)],
        *[[(number[-4:], "number"), (" too", None)]] * chance.randint(0, 2),
    ]


def _generate_hard_negatives(chance: random.Random) -> list[list[LabeledSegment]]:
    place_name = " ".join(
        _random_word(chance).capitalize() for _ in range(chance.choice([1, 1, 2]))
    )
    code = chance.choice(
        [
            _random_digits(chance, 4) + " too",
            _random_word(chance) + _random_digits(chance, 2),
            _random_token(chance),
        ]
    )
    opening, closing = chance.choice(_ASSIGNMENT_DELIMITERS)
    assignment = _random_word(chance) + opening + _random_token(chance) + closing
    texts = [place_name] * chance.choice([1, 1, 1, 1, 2, 2, 3, 5, 20]) + [
        code
    ] * chance.randint(0, 3)
    return [
        [(text, None)]
        for text in [*texts, assignment, _random_digits(chance, chance.randint(1, 3))]
    ]


def _random_word(chance: random.Random) -> str:
    return "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 5)))[
        : chance.choice([-1, None])
    ]


def _random_digits(chance: random.Random, length: int) -> str:
    return "".join(chance.choices(digits, k=length))


def _random_token(chance: random.Random) -> str:
    alphabet = chance.choice([digits + "abcdef", digits + ascii_letters])
    return "".join(chance.choices(alphabet, k=chance.choice([7, 10, 20, 32, 40])))
