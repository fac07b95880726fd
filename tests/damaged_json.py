"""A synthetic JSON message and randomly mutated copies of it for parser tests."""

from __future__ import annotations

import json
import random

VALID_MESSAGE = '{"meta":{"domain":"a\\"b","dt":"x"},"performer":{"user_is_bot":true,"user_id":12},"z":[1.5,{}],"page_id":"7"}'


def generate_mutated_json(count):
    """Yield copies of the message with up to two characters inserted, replaced or deleted. Some remain valid."""
    rng = random.Random(5)
    for _ in range(count):
        pos = rng.randrange(len(VALID_MESSAGE))
        yield VALID_MESSAGE[:pos] + rng.choice(["", *'{}[],:"\\ 1x']) + VALID_MESSAGE[
            pos + rng.randrange(3) :
        ]


def parse_json_type(text):
    """Parse ``text`` as a single JSON value and return its Python type, or ``None`` if it is malformed."""
    try:
        return type(json.loads(text, parse_constant=int))
    except ValueError:
        return None
