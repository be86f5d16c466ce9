"""A small, fully synthetic training set for bootstrapping the PII tagger.

The tagger only sees word shapes, so random letters work as well as real names and prose. Labelled
sentences from your own corpus will give better results and can be added with a union.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from shelfproof.llm.word_shapes import CUES
from shelfproof.operators.reuse import create_literal_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string,start:long,end:long>>"

# Placeholders: # is a digit, {w} a word, {W} a capitalised word, {I} an initial, and {title} or
# {Title} a cue word from that group. Each kind maps to (prefix templates, value templates).
_TEMPLATES = {
    "name": (
        [
            "{Title}. ",
            "{Title} ",
            "{Greeting} ",
            "{Greeting}, ",
            "{Person}: ",
            "my name is ",
        ],
        ["{W} {W}", "{W} {W}", "{W}", "{W} {I}. {W}", "{W} {W}-{W}"],
    ),
    "address": (
        ["", "at ", "{W}: "],
        [
            "# {W} {Street}",
            "## {W} {Street}",
            "### {W} {W} {Street}",
            "#### {W} {Street}",
        ],
    ),
    "local_phone": (
        ["", "{telephone} ", "{Telephone}: ", "{Telephone}. ", "{telephone} {w} at "],
        ["(###) ###-####", "###-###-####", "###.###.####", "## ## ## ## ##"],
    ),
    "national_id": (
        ["", "{IDENTITY} ", "{IDENTITY}: ", "{identity} {w} "],
        ["###-##-####"],
    ),
    "birth_date": (
        ["{birth} ", "{Birth}: ", "{BIRTH}: ", "{birth} on ", "of {birth}: "],
        ["##/##/####", "####-##-##", "##.##.####", "#/##/####"],
    ),
    "masked_email": (
        ["", "{W}: "],
        ["{w} [at] {w} [dot] {w}", "{w}(at){w}(dot){w}", "{w} at {w} dot {w}"],
    ),
}
# Text that resembles the templates above but is not PII, or is handled by the regex patterns.
_HARD_NEGATIVES = [
    *[
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#########",
        "################",
        "#.#",
        "#.#.#",
        "##.##",
    ],
    *[
        "#,###",
        "##%",
        "$###",
        "####-####",
        "(####)",
        "##:##",
        "#### #### #### ####",
        "[#]",
    ],
    *[
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "on ##/##/####",
        "{W}: ####-##-##",
        "## {W} ####",
    ],
    *["###.###.##.###", "##.#.###.##", "{w}.{w}@{w}.{w}", "{w}.##@{w}#.{w}.{w}"],
    "{w}://{w}.{w}/{w}",
    *[
        "{W} {W}",
        "{W}: {W} {W}",
        "{W} {W} {W}",
        "## {W} {W}",
        "{W} {I}. {W}",
        "{w}-{w}",
        "({w})",
    ],
    *["{w}#{w}##", "###{w}###{w}####", "##{w}##{w}##", '{w} = "#{w}###{w}"'],
    *["is {W}", "at {W} {W}", "at {w}", "is {w}", "At {w}"],
    *[
        " ".join([word] * count)
        for word in ("{W}", "{I}", "at", "At")
        for count in (2, 5, 9)
    ],
    *[f"{{{cue}}} {{w}}" for group in CUES for cue in (group, group.title())],
]
_CUE_WORDS = ["at", "at", "is", "dot"]
_ENDINGS = [" "] * 12 + [", ", ", ", ". ", ". ", ".\n", "! ", "? ", "; ", " - ", " | "]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate `count` short texts labelled with PII `spans`. About half are negative examples."""
    rng = random.Random(seed)
    return create_literal_df(
        spark, [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    before, after = _generate_filler_text(rng, ". "), _generate_filler_text(
        rng, separator := rng.choice(_ENDINGS)
    )
    if rng.random() < 0.5:
        return (
            before
            + _fill_template(rng, rng.choice(_HARD_NEGATIVES))
            + separator
            + after,
            [],
        )
    kind = rng.choice(list(_TEMPLATES))
    prefix, value = (
        _fill_template(rng, rng.choice(templates)) for templates in _TEMPLATES[kind]
    )
    start = len(before + prefix)
    span = {"kind": kind, "start": start, "end": start + len(value)}
    return before + prefix + value + separator + after, [span]


def _generate_filler_text(rng: random.Random, separator: str) -> str:
    """Generate a few words to follow `separator`, sometimes title-cased, uppercased or with symbols."""
    style, text = rng.random(), ""
    for _ in range(rng.randint(0, 8)):
        word = rng.choice(_CUE_WORDS) if rng.random() < 0.04 else _generate_word(rng)
        if separator[0] in ".!?" or (
            text and (0.8 < style < 0.92 or rng.random() < 0.05)
        ):
            word = word.title()
        noise = (
            rng.choice(string.punctuation) * rng.randint(1, 3) if style > 0.92 else ""
        )
        separator = rng.choice(_ENDINGS)
        text += (word.upper() if style < 0.08 else word) + noise + separator
    return text


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 12)))


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match name := placeholder[1]:
            case None:
                return rng.choice(string.digits)
            case "I":
                return rng.choice(string.ascii_uppercase)
            case "w" | "W":
                word = _generate_word(rng) + rng.choice(string.ascii_lowercase)
            case _:
                word = rng.choice(CUES[name.lower()])
        return (
            word.title() if name.istitle() else word.upper() if name.isupper() else word
        )

    return re.sub(r"#|\{(\w+)\}", fill_placeholder, template)
