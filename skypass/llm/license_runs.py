"""Match every run of consecutive sentences against licence templates, within a line or across lines.

A licence is usually a small part of a document, may cover only part of a line, and may directly follow another. A Dice
coefficient of t requires the sizes of the two bigram sets to be within a factor of (2 - t) / t. Templates are therefore
pruned to those that share enough bigrams with the whole text, and each run is compared only with those of similar size.

A single word can change which licence a text grants, or negate it, while barely lowering the coefficient. A run must
therefore also contain its template's keywords and add no negation or qualifier.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

from skypass.llm.license_templates import LICENSE_QUALIFIERS, LicenseTemplate

_SENTENCE_BREAK = re.compile(r"[.!?]\s+", re.ASCII)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_DISCRIMINATIVE_WORDS = frozenset(
    {"not", "never", "no", "neither", "nor", "cannot", *LICENSE_QUALIFIERS}
)


def _words(text: str) -> list[str]:
    """Tokenize into lowercase alphanumeric words, normalizing spelling and dropping punctuation and comment markers."""
    return _WORD_PATTERN.findall(
        text.lower()
        .replace("licenc", "licens")
        .replace("n't", " not")
        .replace("n’t", " not")
    )


class SentenceRunMatcher:
    """Finds sentence runs whose bigram Dice coefficient with a template is at least ``min_dice``."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        if not 0 < min_dice <= 1 or not templates:
            raise ValueError(
                "there must be templates, and min_dice must be above 0 and at most 1"
            )
        self._min_dice = min_dice
        self._ratio = (2 - min_dice) / min_dice + 1e-9
        self._licenses = [template.license for template in templates]
        self._keywords = [set(_words(template.keywords)) for template in templates]
        self._wordings = [
            set(pairwise(_words(template.text))) for template in templates
        ]
        self._sizes = list(map(len, self._wordings))
        self._users = defaultdict(list)
        for template_idx, bigrams in enumerate(self._wordings):
            for bigram in bigrams:
                self._users[bigram].append(template_idx)

    def _possible(self, text: str) -> list[int]:
        """Return the indices of the templates that share enough bigrams with the whole text, smallest template first."""
        known_bigrams = set(filter(self._users.__contains__, pairwise(_words(text))))
        overlap_counts = Counter(
            chain.from_iterable(map(self._users.get, known_bigrams))
        )
        return sorted(
            (k for k, n in overlap_counts.items() if n * self._ratio >= self._sizes[k]),
            key=self._sizes.__getitem__,
        )

    def _says_the_same(self, run: list[tuple[str, str]], template_idx: int) -> bool:
        extra_words = (word for word, _ in set(run) - self._wordings[template_idx])
        return _DISCRIMINATIVE_WORDS.isdisjoint(extra_words) and self._keywords[
            template_idx
        ].issubset(chain.from_iterable(run))

    def _best(
        self, run: list[tuple[str, str]], overlap_counts: Counter, candidates: list[int]
    ) -> tuple[float, str] | None:
        """Return (negated Dice, licence) for the template that best matches a run's distinct bigrams, or None."""
        lo = bisect_left(
            candidates, len(run) / self._ratio, key=self._sizes.__getitem__
        )
        hi = bisect_right(
            candidates, len(run) * self._ratio, key=self._sizes.__getitem__
        )
        scores = (
            (2 * overlap_counts[k] / (len(run) + self._sizes[k]), k)
            for k in candidates[lo:hi]
        )
        matches = (
            (dice, k)
            for dice, k in scores
            if dice >= self._min_dice and self._says_the_same(run, k)
        )
        return min(((-dice, self._licenses[k]) for dice, k in matches), default=None)

    def _matching_runs(
        self, sentences: list[list[str]], candidates: list[int]
    ) -> Iterator[tuple[float, int, int, str]]:
        """Yield (negated Dice, sentence count, first sentence index, best licence) for each matching run.

        Bigrams are ordered by last occurrence, so a reverse scan gives those of each run ending at the current sentence.
        """
        max_run_size = self._sizes[candidates[-1]] * self._ratio
        sentence_by_bigram = OrderedDict()
        previous_word = []
        for last, words in enumerate(sentences):
            for position, bigram in enumerate(pairwise(previous_word + words)):
                sentence_by_bigram[bigram] = (
                    last - 1 if position < len(previous_word) else last
                )
                sentence_by_bigram.move_to_end(bigram)
            previous_word = words[-1:]
            overlap_counts = Counter()
            run = []
            for first, bigrams in groupby(
                reversed(sentence_by_bigram), sentence_by_bigram.get
            ):
                run += (new_bigrams := list(bigrams))
                if len(run) > max_run_size:
                    break
                overlap_counts.update(
                    chain.from_iterable(
                        self._users.get(bigram, ()) for bigram in new_bigrams
                    )
                )
                if overlap_counts and (
                    best_match := self._best(run, overlap_counts, candidates)
                ):
                    yield best_match[0], last - first + 1, first, best_match[1]

    def __call__(self, text: str) -> list[tuple[int, int, str, float]]:
        """Return (first line, last line, licence, Dice coefficient) for each matching run.

        A match often still matches with a sentence added or removed, so a run is dropped if better matches already
        cover at least half of its words.
        """
        if not (candidates := self._possible(text)):
            return []
        sentences, line_numbers, offsets = [], [], [0]
        for line_no, line in enumerate(text.split("\n")):
            for words in filter(None, map(_words, _SENTENCE_BREAK.split(line))):
                sentences.append(words)
                line_numbers.append(line_no)
                offsets.append(offsets[-1] + len(words))

        covered, matches = bytearray(offsets[-1]), []
        for neg_dice, n_sentences, first, license in sorted(
            self._matching_runs(sentences, candidates)
        ):
            start = offsets[first]
            end = offsets[first + n_sentences]
            if 2 * covered.count(1, start, end) < end - start:
                covered[start:end] = b"\1" * (end - start)
                matches.append(
                    (
                        line_numbers[first],
                        line_numbers[first + n_sentences - 1],
                        license,
                        -neg_dice,
                    )
                )
        return sorted(matches)
