"""Texts for the tests, all made up."""

import random

WORDS = ("the river of stone and light was quiet while people of that town went to market with bread for children "
         "in morning rain they talked about weather harvest music old roads new bridges letters ships winter").split()


def prose(seed: int, words: int) -> str:
    """Sentences of random words, the same for the same seed."""
    chance = random.Random(seed)
    found = []
    while len(found) < words:
        sentence = [chance.choice(WORDS) for _ in range(chance.randint(5, 12))]
        found += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(found[:words])


ODD_TEXTS = [None, "", " ", "\n\t ", "one", "One  two", " leading", "trailing ", "a b   c", "▁x ▁ y",
             "naïve Über Été \U0001f600\U0001f600", "x\x00y", "a\r\nb\r\n\r\nc", "<s> </s> <unk> <|endoftext|> z",
             "  two  spaces   three ", "word " * 3000, "日本語の文", "1 22 333 4444", "tab\tand\vfeed\f!", "it's we'll  don't"]
