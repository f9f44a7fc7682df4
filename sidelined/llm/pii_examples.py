"""Synthetic training data for the span model: generated PII and hard negatives embedded in corpus words.

Corpora are unannotated, and real PII should not be handled just to train a detector. Every value here is randomly
generated from a template.
"""

import random
import re
import string
from collections.abc import Sequence

from sidelined.llm.span_features import CUE_WORDS, luhn_sum
from sidelined.llm.span_model import Example, Span

# Templates by entity type. « and » delimit the entity. # is a digit, ^ is an uppercase letter, {x} is a field
# filled by _generate_field_value, and <a|b> is a random choice.
ENTITY_TEMPLATES = {
    "mailbox": (
        "«{user}@{host}.{domain}»",
        "«{user} <[at]|(at)|at> {word} <[dot]|(dot)|dot> {domain}»",
        "«{user}<[at]|(at)| [at] | (at) >{host}.{domain}»",
    ),
    "telephone": (
        "«<+# ||>(###) ###-####»",
        "«<###-###-####|###.###.####|+## ### #######|+## # ## ## ## ##>»",
        "{phone}<:|.||> «<##########|#### ######|## ## ## ## ##|### ### ###|###-####|### #### ####>»",
    ),
    "account": (
        "«{card}»",
        "«{card}»",
        "«^^## #### #### #### #### <##|####>»",
    ),
    "identity": (
        "«###-##-####»",
        "{identity}<:| no.| number|> «<#########|^########|###-##-####>»",
    ),
    "birthdate": ("{birth}<:| on|> «{date}»",),
    "address": ("«<#|##|###|####> {Word}< {Word}||> {Street}»",),
    "name": (
        "{Title}<.|> «<{Word}|{Word} {Word}|{Given} {Word}>»",
        "{naming}<:|,| is|> «<{Word}|{Given}> {Word}»",
        "«{Given} {Word}»",
    ),
    "secret": (
        '{secret}< = |=|: >"«{code}»"',
        "{secret}< = |=|: | >«{code}»",
        '{secret}< = |=|: >"«{letters}»"',
        "{secret}< = |=>«{letters}»",
    ),
}

# Text that resembles PII but is not.
HARD_NEGATIVE_TEMPLATES = (
    "{number}",
    "{number}",
    "<$|€|No. |(|p. |-|+|>{number}<%|.|,|)| km|th|>",
    "{number}<.|,|-|:|/| | x | - >{number}",
    "{number}<.|,|-|:|/| >{number}<.|,|-|:|/| >{number}",
    "<v|version |Version |>#.<#|##><|.#|.##.####>",
    "<#|##|###>.<#|##|###>.<#|##|###>.<#|##|###>",
    "<####|##|#> <####|##|#> <####|##|#> <####|##|#> <####|##|#>",
    "<##########|#########|^########|###-#-##-######-#>",
    "{miscopied}",
    "{miscopied}",
    "{date}",
    "<on|since|Date:> {date}",
    "{code}",
    '{word}< = |=|: >"{code}"',
    '{word}< = |=|: ><"{letters}"|{letters}>',
    "{secret}<|:|,|.| {word}| {word} {word}> <{word}|{Word}>",
    '{secret} <{word}|{word} {word}> "{letters}"',
    "{Word} {Word}",
    "{Word} {Word} {Word}< {Word} {Word}|, {word} #.#|>",
    "{number} {Word}< {Word}|>",
    "{number} {word} {cue}",
    "{cue} <#|##|####>",
    "{Cue} {word} {number}",
    "{phrase} <{cue}|{Cue}> {phrase}",
    "{phrase} <{cue}|at|dot> {phrase} <{cue}|{domain}>",
    "{phrase}<|,|.> {phrase} <{domain}|{street}|{Street}>",
    "<{title}|{Title}|{naming}|{given}|{Given}><|,|.> {phrase}<|,|. {Word}>",
    "<@{word}|{word} @ {number}|{word} dot {word}|^^-^^ #.#>",
)

_SUFFIXES = (
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ",",
    ".\n",
    ";",
    ")",
    " |",
    "!!",
    "***",
    "###",
    "%%%",
    "$$$",
    "&&&",
)


def generate_synthetic_examples(
    corpus_words: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate short texts with up to three entities or hard negatives each. ``corpus_words`` may be empty."""
    rng, examples = random.Random(seed), []
    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 1, 2, 2, 3))):
            text += _generate_filler_text(rng, corpus_words, rng.choice((0, 1, 2, 4)))
            kind = rng.choice(list(ENTITY_TEMPLATES)) if rng.random() < 0.45 else None
            prefix, *parts = re.split(
                "[«»]",
                _render_template(
                    rng,
                    rng.choice(
                        ENTITY_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES
                    ),
                ),
            )
            if kind:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + parts[0]))
                )
            text += f"{prefix}{''.join(parts)}{rng.choice(_SUFFIXES)} "
        examples.append(
            (
                text + _generate_filler_text(rng, corpus_words, rng.choice((0, 2, 3))),
                spans,
            )
        )
    return examples


def _generate_filler_text(
    rng: random.Random, corpus_words: Sequence[str], num_words: int
) -> str:
    sampled_words = (
        rng.choice(corpus_words) if corpus_words and rng.random() < 0.7 else None
        for _ in range(num_words)
    )
    return "".join(
        f"{word or _render_template(rng, '<{word}|{word}|{word}|{word},|{word}.|{Word}|at>')} "
        for word in sampled_words
    )


def _render_template(rng: random.Random, template: str) -> str:
    template = re.sub(
        "<(.*?)>", lambda match: rng.choice(match[1].split("|")), template
    )
    template = re.sub(
        "[#^]",
        lambda match: rng.choice(
            string.digits if match[0] == "#" else string.ascii_uppercase
        ),
        template,
    )
    return re.sub(
        r"\{(\w+)}", lambda match: _generate_field_value(rng, match[1]), template
    )


def _generate_field_value(rng: random.Random, field_name: str) -> str:
    """Generate a random value for a template field. A title-case field name produces a title-case value."""
    match field_name:
        case _ if field_name.istitle():
            return _generate_field_value(rng, field_name.lower()).title()
        case "word":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        case "phrase":
            return " ".join(
                _generate_field_value(rng, "word") for _ in range(rng.randint(1, 7))
            )
        case "letters":
            return _render_template(rng, "<{word}|{Word}><|{word}|{Word}{Word}>")
        case "number":
            return _render_template(
                rng, "#" * rng.choice((1, 1, 2, 2, 3, 4, 4, 5, 6, rng.randint(7, 14)))
            )
        case "user":
            return _render_template(rng, "{word}<||.{word}|.##|##|_{word}>")
        case "host":
            return _render_template(rng, "{word}<||#.{word}|.{word}>")
        case "date":
            return _render_template(
                rng,
                "<####-##-##|##/##/####|##.##.####|## {Month} ####|# {Month} ####|{Month} ##, ####>",
            )
        case "code":
            alphabet = rng.choice(
                (string.hexdigits[:16], string.ascii_letters + string.digits)
            )
            return "".join(
                rng.choices(alphabet, k=rng.choice((19, 31, 39, 63)))
            ) + rng.choice(string.digits)
        case "card" | "miscopied":
            payload = _render_template(rng, "#" * rng.choice((14, 15, 15)))
            digits = payload + str(
                (
                    rng.randint(1, 9) * (field_name == "miscopied")
                    - luhn_sum(payload + "0")
                )
                % 10
            )
            groups = re.fullmatch(
                "(.{4})(.{6})(.{5})" if len(digits) == 15 else "(.{4})" * 4, digits
            ).groups()
            return rng.choice(("", "", " ", "-")).join(groups)
        case "cue":
            return _generate_field_value(rng, rng.choice(list(CUE_WORDS)))
        case _:
            return rng.choice(CUE_WORDS[field_name].split())
