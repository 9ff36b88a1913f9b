"""Texts made up for tests: empty, odd white space, control strings, long words, junk."""

import random

ODD_TEXTS = [
    None, "", " ", "\n", "\n\n  \n", "a", "It's we'LL don't", "x" * 5000, "For " * 3000, "1 2  3   4\t5\r\n6",
    "end<|endoftext|>start <|startoftext|> <|ENDOFTEXT|>", "é ́x Å ẛ̣", "a b  c   d　 e\x85f\x1cg",
    "日本語のテキスト。次の文！ 終わり", "🙂🙂 🙂a​b", "no-break !?  line", "One. Two! Three?\nFour.\n\nFive",
]


def random_texts(n: int, seed: int = 3) -> list[str]:
    rnd = random.Random(seed)
    pieces = [" ", "  ", "\n", "\t", " ", "　", "'s", "'", ".", "!", "a", "The", "éa", "ß", "9", "12", "__", "́", "\x1f", "​"]
    return ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(60))) for _ in range(n)]
