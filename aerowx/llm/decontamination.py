"""Finding test items of a benchmark inside training documents.

Test items form a BM25 inverted index whose postings are cut into blocks of neighbouring
items. Every passage of every document is a query: blocks whose best possible score stays
under the threshold are skipped (block-max WAND), the items of the others are scored, and all
above the threshold are verified by the share of their question and answer that the document
repeats word for word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
ANSWER = re.compile(r"(?<=[.?!:\n])\s+(?=\S[^.?!:\n]*[.!]?\s*\Z)")
"""Where the last sentence, taken as the answer, begins."""

BLOCK = 4
"""Items in one block of postings."""

FOUND = "array<struct<item_id: long, score: double, overlap: double, question_overlap: double, answer_overlap: double>>"


def shingles(words: list[str], size: int) -> set[str]:
    """Distinct runs of `size` words; all words as one run if there are fewer."""
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class ItemIndex:
    """BM25 postings of test items; an item's impacts add up to 1 over its own terms."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, k1: float = 1.2, b: float = 0.75) -> None:
        items = [(item, text) for item, text in items if WORD.search(text or "")]
        self.ids = [item for item, _ in items]
        bags = [Counter(WORD.findall(text.lower())) for _, text in items]
        lengths = [bag.total() for bag in bags]
        self.longest, mean = max(lengths, default=1), sum(lengths) / max(1, len(lengths))
        found_in = Counter(term for bag in bags for term in bag)
        postings: dict[str, list[tuple[int, float]]] = {}
        for at, (bag, length) in enumerate(zip(bags, lengths, strict=True)):
            impacts = {
                term: np.log1p((len(bags) - found_in[term] + 0.5) / (found_in[term] + 0.5))
                * n * (k1 + 1) / (n + k1 * (1 - b + b * length / mean))
                for term, n in bag.items()
            }
            total = sum(impacts.values())
            for term, impact in impacts.items():
                postings.setdefault(term, []).append((at, impact / total))
        self.terms = {term: i for i, term in enumerate(postings)}
        self.items = [np.array([at for at, _ in posting]) for posting in postings.values()]
        self.impacts = [np.array([impact for _, impact in posting]) for posting in postings.values()]
        # Highest impact of each term in each block; the last row is for other words.
        self.peaks = np.zeros((len(postings) + 1, len(bags) // BLOCK + 1), np.float32)
        for term, (at, impact) in enumerate(zip(self.items, self.impacts, strict=True)):
            np.maximum.at(self.peaks[term], at // BLOCK, impact)
        self.highest = self.peaks.max(1)
        self.parts = []
        for _, text in items:
            cut = found.start() if (found := ANSWER.search(text)) else len(text)
            self.parts.append([shingles(WORD.findall(part.lower()), shingle) for part in (text, text[:cut], text[cut:])])

    def above(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Items that a passage with these distinct terms reaches `threshold` for."""
        hopeful = self.peaks[terms].sum(0) >= threshold - 1e-4
        if hopeful.any():
            terms = terms[self.peaks[terms][:, hopeful].any(1)]
            items = np.concatenate([self.items[t] for t in terms])
            impacts = np.concatenate([self.impacts[t] for t in terms])
            kept = hopeful[items // BLOCK]
            scores = np.bincount(items[kept], impacts[kept])
            for at in np.flatnonzero(scores >= threshold):
                yield int(at), float(scores[at])


def leak_finder(index: ItemIndex, shingle: int, overlap: float, threshold: float) -> Callable[[str | None], list[dict]]:
    """Finds the test items of `index` in one text."""

    def find(text: str | None) -> list[dict]:
        words = WORD.findall((text or "").lower())
        terms = np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words))
        best: dict[int, float] = {}
        step = index.longest
        starts = np.arange(0, max(1, len(words) - step), step)
        sums = np.r_[0.0, np.cumsum(index.highest[terms])]
        # No item scores more than the highest impacts of all words in the passage.
        hopeful = sums[np.minimum(starts + 2 * step, len(words))] - sums[starts] >= threshold - 1e-4
        for start in starts[hopeful].tolist():
            passage = np.unique(terms[start : start + 2 * step])
            for item, score in index.above(passage[passage >= 0], threshold):
                best[item] = max(score, best.get(item, 0))
        if not best:
            return []
        own = shingles(words, shingle)
        joined = f" {' '.join(words)} "
        rows = []
        for item, score in sorted(best.items()):
            whole, question, answer = (
                sum(s in own or (s.count(" ") + 1 < shingle and f" {s} " in joined) for s in part) / len(part) if part else 1.0
                for part in index.parts[item]
            )
            _, asked, answered = index.parts[item]
            if whole >= overlap or asked and question >= overlap or len(answered) > len(asked) and answer >= overlap:
                rows.append(
                    {"item_id": index.ids[item], "score": score, "overlap": whole, "question_overlap": question, "answer_overlap": answer}
                )
        return rows

    return find


def leaks(benchmark: DataFrame, shingle: int = 5, overlap: float = 0.8, threshold: float = 0.5, shard: int = 1_000) -> Column:
    """A column of the test items found in `text`, for documents in any plan.

    An item is found if a passage gathers at least `threshold` of its BM25 weight and the
    document holds at least `overlap` of the word shingles of the whole item, of its question,
    or of an answer longer than the question. The index is held for `shard` items at a time, so a large benchmark makes several small
    indexes. Items without words are never found.
    """
    rows = [(row["item_id"], row["text"]) for row in benchmark.select("item_id", "text").distinct().toLocalIterator()]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))

    def finder(items: list[tuple[int, str]]) -> Column:
        @F.pandas_udf(FOUND)
        def found(texts: pd.Series) -> pd.Series:
            find = leak_finder(ItemIndex(items, shingle), shingle, overlap, threshold)
            return pd.Series([find(text) for text in texts], dtype="object")

        return found("text")

    parts = [finder(rows[i : i + shard]) for i in range(0, max(1, len(rows)), shard)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def leaked_items(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """One row for each document and test item it repeats: `doc_id`, `item_id` and the scores.

    Repeated documents stay repeated; null and empty texts hold no item.
    """
    return docs.select("doc_id", F.explode(leaks(benchmark, **options)).alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """`docs` without the documents that hold a test item."""
    return docs.where(F.size(leaks(benchmark, **options)) == 0)
