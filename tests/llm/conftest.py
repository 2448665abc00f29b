import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


@pytest.fixture
def prose(rng):
    """Made-up prose of a given number of words, for texts that tests plant."""
    vocabulary = ["".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 7))) for _ in range(2000)]

    def write(words: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(words))

    return write
