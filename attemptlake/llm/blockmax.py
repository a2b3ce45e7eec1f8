"""An inverted index with block maxima, for exact top-k by sum of term weights.

Documents get ordinals, and every run of ``BLOCK`` ordinals is a block. Beside
its postings a term keeps the largest weight it has in each block. For a query,
the block maxima add up to an upper bound of every score in a block. Blocks are
scored in falling order of that bound, until no bound left can reach the k-th
best score found: the rest is skipped without loss. If a query's terms are so rare
that they have about as many maxima as postings, all its postings are added up.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
#: Postings for each block maximum from which on the maxima are worth a look.
DENSE = 16


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start..start+length-1 of every span, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BlockMaxIndex:
    """Built from postings (term number, document ordinal, weight > 0)."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, weights: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        terms, self.docs, self.weights = terms[order], docs[order], weights[order]
        self.n_docs, self.n_blocks = n_docs, -(-n_docs // BLOCK)
        cell = terms.astype(np.int64) * max(1, self.n_blocks) + self.docs // BLOCK
        # One entry for each term and block that meet; its postings are adjacent.
        first = np.flatnonzero(np.diff(cell, prepend=-1)) if len(cell) else np.zeros(0, np.int64)
        self.entry_start = first
        self.entry_length = np.diff(np.append(first, len(cell)))
        self.entry_block = (cell[first] % max(1, self.n_blocks)).astype(np.int32)
        self.entry_max = np.maximum.reduceat(self.weights, first) if len(first) else np.zeros(0)
        self.term_start = np.searchsorted(terms[first], np.arange(n_terms + 1))
        self.posting_start = np.append(first, len(cell))[self.term_start]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k best ordinals and their scores, best first, ties to smaller ordinals.

        ``terms`` are distinct term numbers, ``weights`` their query weights.
        Documents that share no term, and the ordinal ``skip``, are left out."""
        lengths = self.term_start[terms + 1] - self.term_start[terms]
        starts, ends = self.posting_start[terms], self.posting_start[terms + 1]
        if np.sum(ends - starts) < DENSE * np.sum(lengths):
            return self._score_all(starts, ends, weights, k, skip)
        entries = spans(self.term_start[terms], lengths)
        query = np.repeat(weights, lengths)
        block = self.entry_block[entries]
        bound = np.bincount(block, self.entry_max[entries] * query, minlength=self.n_blocks)
        # Sums in another order may differ in the last digits.
        bound = bound * (1 + 1e-9)
        order = np.argsort(-bound, kind="stable")
        order = order[: np.count_nonzero(bound)]
        found, scores, done, take = np.zeros(0, np.int64), np.zeros(0), 0, 4
        place = np.full(self.n_blocks, -1)
        while done < len(order) and k:
            least = scores[k - 1] if len(scores) >= k else 0.0
            visit = order[done : done + take]
            visit = visit[bound[visit] >= least]
            if not len(visit):
                break
            place[:] = -1
            place[visit] = np.arange(len(visit))
            here = np.flatnonzero(place[block] >= 0)
            e = entries[here]
            postings = spans(self.entry_start[e], self.entry_length[e])
            at = np.repeat(place[block[here]], self.entry_length[e]) * BLOCK + self.docs[postings] % BLOCK
            total = np.bincount(at, self.weights[postings] * np.repeat(query[here], self.entry_length[e]))
            hit = np.flatnonzero(total)
            ordinal = visit[hit // BLOCK] * BLOCK + hit % BLOCK
            keep = ordinal != skip
            found, scores = np.append(found, ordinal[keep]), np.append(scores, total[hit][keep])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            done, take = done + take, take * 4
        return found, scores

    def _score_all(
        self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, k: int, skip: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """As ``search``, from all postings between ``starts`` and ``ends``."""
        lists = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
        if not lists or not k:
            return np.zeros(0, np.int64), np.zeros(0)
        docs = np.concatenate([self.docs[s] for s in lists])
        parts = np.concatenate([self.weights[s] for s in lists]) * np.repeat(weights, ends - starts)
        total = np.bincount(docs, parts, minlength=self.n_docs)
        if skip >= 0:
            total[skip] = 0
        least = np.partition(total, -k)[-k] if len(total) > k else 0.0
        found = np.flatnonzero((total >= least) & (total > 0))
        found = found[np.lexsort((found, -total[found]))[:k]]
        return found, total[found]
