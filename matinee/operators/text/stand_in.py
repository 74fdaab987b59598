"""A stub completion model, so that jobs can run when no model is supplied.

It is not a language model. It returns templated responses and ignores the requested model name.
"""

from __future__ import annotations

import re

from matinee.operators.text.models import TextModel
from matinee.operators.text.sentiment import BUILT_IN_WEIGHTS

_OPINION_PATTERN = re.compile(r"(not |[a-z]+n['’]t )?([a-z]+)")
_DISCOUNT_PATTERN = re.compile(r"^Discount: (\d+%)$", re.MULTILINE)
_CODE_PATTERN = re.compile(r"^Code: (<\S+>)$", re.MULTILINE)


def _extract_opinion_words(text: str) -> tuple[list[str], list[str]]:
    """Return the distinct positive and negative opinion words in the text."""
    positive, negative = {}, {}
    for negation, word in _OPINION_PATTERN.findall(text.lower()):
        if word in BUILT_IN_WEIGHTS:
            group = (
                positive if (BUILT_IN_WEIGHTS[word] > 0) != bool(negation) else negative
            )
            group[f"not {word}" if negation else word] = None
    return list(positive), list(negative)


def _generate_offer(instruction: str, review: str) -> str:
    if discount_match := _DISCOUNT_PATTERN.search(instruction):
        discount = discount_match[1]
    else:
        positive, negative = _extract_opinion_words(review)
        discount = re.findall(r"\d+%", instruction)[
            0 if len(positive) > len(negative) else -1
        ]
    code_match = _CODE_PATTERN.search(instruction)
    return (
        f"Thank you for your review! 🎬 Enjoy {discount} off food on your next visit. 🍿 "
        f"Just show this email at reception{f' and quote {code_match[1]}' if code_match else ''}."
    )


def _generate_response(prompt: str | list[dict]) -> str:
    if isinstance(prompt, list):
        return f"I have read all {len(prompt)} turns, the last from {prompt[-1]['role']}. How can I help further?"
    instruction, _, review = prompt.partition("<review>")
    if "discount" in instruction and re.search(r"\d%", instruction):
        return _generate_offer(instruction, review)
    positive, negative = _extract_opinion_words(review or instruction)
    return f"- Strong points: {', '.join(positive) or 'none found'}\n- Weak points: {', '.join(negative) or 'none found'}"


STUB_MODEL = TextModel(
    lambda: lambda _names, prompts: [_generate_response(prompt) for prompt in prompts],
    batch_size=1_024,
)
