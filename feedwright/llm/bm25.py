"""A BM25 index shard: local postings weighted by corpus-wide statistics."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from feedwright.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from feedwright.llm.terms import top_bits

# Document frequencies are stored per term hash bucket, so the table has a fixed size regardless of the corpus.
FREQUENCY_BITS = 20
BM25_K1 = 1.2
BM25_B = 0.75

_DOC_BITS = 23
_TERM_BITS = 40
# A term matching more than this fraction of all query-document pairs is cheaper to score by matrix multiplication.
_DENSE_FRACTION = 1 / 70
_DENSE_CELLS = 1 << 23
_SCORES_AT_ONCE = 1 << 21
_HITS_AT_ONCE = 1 << 15
_STRIP_WIDTH = 8
# A posting that matches a query term: the range of strips listing its queries, and its score contribution.
# Keep this a plain list: ``np.add.at`` is many times slower with a dtype that was pickled for a task.
_MATCH_DTYPE = [("first", np.int64), ("strips", np.int32), ("impact", np.float32)]


class Postings(NamedTuple):
    """Distinct (term, document) pairs with their term frequencies, sorted by term and then document."""

    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Postings":
        pairs, counts = np.unique(
            top_bits(hashes, _TERM_BITS) << _DOC_BITS
            | offsets_to_parent_indices(offsets),
            return_counts=True,
        )
        return cls(pairs >> _DOC_BITS, pairs & (1 << _DOC_BITS) - 1, counts)

    def buckets(self) -> np.ndarray:
        return self.terms >> _TERM_BITS - FREQUENCY_BITS


def compute_idf(doc_freqs: np.ndarray, doc_count: int) -> np.ndarray:
    """Compute the Robertson-Sparck Jones IDF per bucket. Terms in at least half of all documents get zero weight."""
    docs_without_term = np.maximum(doc_count - doc_freqs, 0)
    return np.maximum(np.log((docs_without_term + 0.5) / (doc_freqs + 0.5)), 0).astype(
        np.float32
    )


class PostingLists(NamedTuple):
    """Maps each of the sorted ``terms`` to its documents and their score contributions, over ``size`` documents."""

    terms: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    size: int

    @classmethod
    def of(
        cls, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int
    ) -> "PostingLists":
        """Build posting lists from postings sorted by term."""
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        offsets = np.append(starts, len(terms)).astype(np.int32)
        return cls(
            terms[starts],
            offsets,
            docs.astype(np.min_scalar_type(size)),
            impacts.astype(np.float32),
            size,
        )

    @classmethod
    def joined(cls, parts: Sequence["PostingLists"]) -> "PostingLists":
        doc_offsets = lengths_to_offsets([part.size for part in parts])
        terms = np.concatenate(
            [part.terms[offsets_to_parent_indices(part.offsets)] for part in parts]
        )
        docs = np.concatenate(
            [part.docs + doc_offset for part, doc_offset in zip(parts, doc_offsets)]
        )
        impacts = np.concatenate([part.impacts for part in parts])
        order = np.argsort(terms, kind="stable")
        return cls.of(terms[order], docs[order], impacts[order], int(doc_offsets[-1]))

    def only(self, docs: Sequence[int]) -> "PostingLists":
        """Filter the posting lists to the given documents, renumbering them from 0."""
        new_ids = np.full(self.size, -1)
        new_ids[docs] = np.arange(len(docs))
        selected = np.flatnonzero(new_ids[self.docs] >= 0)
        terms = self.terms[offsets_to_parent_indices(self.offsets)[selected]]
        return self.of(
            terms, new_ids[self.docs[selected]], self.impacts[selected], len(docs)
        )

    def score_bands(self, queries: "Queries") -> Iterator[tuple[int, np.ndarray]]:
        """Yield the document-by-query score matrix in row bands of bounded size, as (first document, scores)."""
        _, query_lists, doc_lists = np.intersect1d(
            queries.terms, self.terms, assume_unique=True, return_indices=True
        )
        pair_counts = queries.lengths[query_lists] * self._lengths(doc_lists)
        dense = np.flatnonzero(pair_counts > _DENSE_FRACTION * queries.size * self.size)
        dense = dense[
            np.argsort(-pair_counts[dense], kind="stable")[
                : _DENSE_CELLS // (queries.size + self.size)
            ]
        ]
        weights = self._matrix(doc_lists[dense]).T
        query_matrix = queries.matrix(query_lists[dense])

        query_lists = np.delete(query_lists, dense)
        doc_lists = np.delete(doc_lists, dense)
        postings = concat_ranges(self.offsets[doc_lists], self._lengths(doc_lists))
        matches = np.empty(len(doc_lists), _MATCH_DTYPE)
        matches["first"], matches["strips"] = queries.spans(query_lists)
        matches = matches.repeat(self._lengths(doc_lists))
        docs = self.docs.take(postings)
        matches["impact"] = self.impacts.take(postings)
        matches = matches.take(np.argsort(docs, kind="stable"))
        offsets = lengths_to_offsets(np.bincount(docs, minlength=self.size))
        num_bands = min(-(-self.size * queries.size // _SCORES_AT_ONCE), self.size)
        for start, end in pairwise(
            self.size * band // num_bands for band in range(num_bands + 1)
        ):
            padded = np.empty((end - start, queries.columns), np.float32)
            padded[:, queries.size :] = 0
            scores = np.matmul(
                weights[start:end], query_matrix, out=padded[:, : queries.size]
            )
            queries.credit(
                padded,
                offsets[start : end + 1] - offsets[start],
                matches[offsets[start] : offsets[end]],
            )
            yield start, scores

    def _lengths(self, term_indices: np.ndarray) -> np.ndarray:
        return (self.offsets[term_indices + 1] - self.offsets[term_indices]).astype(
            np.int64
        )

    def _matrix(self, term_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(term_indices), self.size), np.float32)
        lengths = self._lengths(term_indices)
        postings = concat_ranges(self.offsets[term_indices], lengths)
        matrix.ravel()[
            np.repeat(np.arange(len(term_indices)) * self.size, lengths)
            + self.docs[postings]
        ] = self.impacts[postings]
        return matrix


class Queries:
    """A batch of queries, each made of one document's distinct terms. Larger batches lower the cost per score.

    Each term's query list is stored in fixed-width strips, which are copied whole rather than element by element. The
    last strip is padded with the indices of extra ``columns`` that follow the query columns.
    """

    def __init__(self, parts: Sequence[PostingLists]):
        query_offsets = lengths_to_offsets([part.size for part in parts])
        self.terms = np.unique(np.concatenate([part.terms for part in parts]))
        self.size = int(query_offsets[-1])
        indices_by_part = [np.searchsorted(self.terms, part.terms) for part in parts]
        self.lengths = np.zeros_like(self.terms)
        for part, term_indices in zip(parts, indices_by_part):
            self.lengths[term_indices] += np.diff(part.offsets)
        self.columns, self._offsets = self.size + _STRIP_WIDTH, lengths_to_offsets(
            -(-self.lengths // _STRIP_WIDTH)
        )
        padding = np.arange(
            self.size, self.columns, dtype=np.min_scalar_type(self.columns)
        )
        self._strips, write_offsets = (
            np.tile(padding, (self._offsets[-1], 1)),
            self._offsets[:-1] * _STRIP_WIDTH,
        )
        for part, term_indices, query_offset in zip(
            parts, indices_by_part, query_offsets
        ):
            self._strips.put(
                concat_ranges(write_offsets[term_indices], np.diff(part.offsets)),
                part.docs + query_offset,
            )
            write_offsets[term_indices] += np.diff(part.offsets)

    def spans(self, term_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first strip index and the strip count for each term."""
        starts = self._offsets[term_indices]
        return starts, self._offsets[term_indices + 1] - starts

    def matrix(self, term_indices: np.ndarray) -> np.ndarray:
        """Build a term-by-query indicator matrix, with 1 where the query contains the term."""
        matrix = np.zeros((len(term_indices), self.size), np.float32)
        query_ids = self._strips.ravel()
        for row, start, length in zip(
            matrix,
            self._offsets[term_indices] * _STRIP_WIDTH,
            self.lengths[term_indices],
        ):
            row[query_ids[start : start + length].astype(np.intp)] = 1
        return matrix

    def credit(
        self, scores: np.ndarray, row_offsets: np.ndarray, matches: np.ndarray
    ) -> None:
        """Add each match's impact to its queries' ``scores`` in place. ``row_offsets`` delimits each row's matches."""
        strip_counts = matches["strips"].astype(np.intp)
        impacts = matches["impact"].copy()
        strip_offsets = lengths_to_offsets(strip_counts)
        lengths = strip_counts * _STRIP_WIDTH
        shifts = matches["first"] - strip_offsets[:-1]
        # Also split batches within a row, so they fit in the CPU cache even for long documents.
        bounds = np.union1d(
            row_offsets,
            np.searchsorted(
                strip_offsets,
                np.arange(0, strip_offsets[-1], _HITS_AT_ONCE // _STRIP_WIDTH),
            ),
        )
        rows = np.searchsorted(row_offsets, bounds, side="right") - 1
        for row, (start, end), span in zip(
            rows.tolist(),
            pairwise(bounds.tolist()),
            pairwise(strip_offsets[bounds].tolist()),
        ):
            strip_indices = shifts[start:end].repeat(
                strip_counts[start:end]
            ) + np.arange(*span)
            columns = self._strips.take(strip_indices, axis=0).ravel().astype(np.intp)
            np.add.at(
                scores[row], columns, impacts[start:end].repeat(lengths[start:end])
            )


class IndexShard:
    """An inverted index of documents given as word hashes. Documents from any shard can query its ``lists``."""

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ):
        postings = Postings.of(hashes, offsets)
        relative_length = np.diff(offsets) / max(mean_length, 1)
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        saturated_tf = (
            postings.counts
            * (BM25_K1 + 1)
            / (postings.counts + length_norm[postings.docs])
        )
        impacts = idf[postings.buckets()] * saturated_tf
        positive = impacts > 0
        self.lists = PostingLists.of(
            postings.terms[positive],
            postings.docs[positive],
            impacts[positive],
            len(offsets) - 1,
        )

    def scores(self, doc: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of ``doc`` as the query."""
        return np.concatenate(
            [
                band[:, 0]
                for _, band in self.lists.score_bands(Queries([self.lists.only([doc])]))
            ]
        )
