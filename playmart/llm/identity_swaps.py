"""Generate counterfactual sentences by swapping identity terms."""

from collections.abc import Iterator, Sequence

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "turkish",
        "nigerian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)


class IdentitySwaps:
    """Swaps identity terms within their groups. Each term must be a single lowercase word."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        self._alternatives: dict[str, set[str]] = {}
        for group in groups:
            for term in group:
                self._alternatives.setdefault(term, set()).update(set(group) - {term})

    def counterfactuals(self, sentence: str) -> Iterator[str]:
        """Yield a variant for each term in the sentence and each alternative, swapping all occurrences of the two."""
        words = sentence.split(" ")
        for term in sorted(self._alternatives.keys() & words):
            for alternative in sorted(self._alternatives[term]):
                swaps = {term: alternative, alternative: term}
                yield " ".join(swaps.get(word, word) for word in words)
