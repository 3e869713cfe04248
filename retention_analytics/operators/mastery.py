"""The chance that a learner knows a word, traced through all practice.

Each learner and word form a chain of practice rows.  At every row the word is
either known or not; the row only shows a success or a failure, and either may
come by a guess or a slip.  Between rows a word may be learnt or forgotten.  The
five chances behind this are the same for all chains and are fitted by
expectation-maximization.

A chain's part in the fit depends on its successes and failures alone, so each
round runs over distinct sequences of them with their counts.  Chains are cut
where Spark's range partitions end, and a chain of any length is spread over
many tasks.  Cut pieces exchange what they know through a 2 x 2 matrix each: at
most two a partition, and one for every ``LONGEST`` rows of a chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.storage import written

SUCCESS = 0.5
# Rows in a piece of a chain, and rows handled at a time, at most about twice as many.
LONGEST = 1 << 18


class Chances(NamedTuple):
    start: float = 0.5
    learn: float = 0.2
    forget: float = 0.1
    guess: float = 0.2
    slip: float = 0.1


class Link(NamedTuple):
    """What a piece is told of its chain: the state before it, and the odds of all that follows."""

    opens: bool
    before: tuple[float, float]
    after: tuple[float, float]


def _pieces(longest: int):
    """mapInPandas body: sorted rows become pieces of chains, with a byte for each row's outcome.

    A piece ends with its chain, with the partition, or soon after ``longest``
    rows.  ``edge`` marks every piece whose chain may go on in another one.
    """

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held, open_before = TaskContext.get().partitionId(), 0, None, True

        def table(runs, ends):
            nonlocal number, open_before
            rows = []
            for user, lexeme, outcomes in runs:
                long = len(outcomes) >= longest
                rows.append((user, lexeme, part, number, outcomes, open_before or long or ends))
                number, open_before = number + 1, long
            return pd.DataFrame(rows, columns=["user_id", "lexeme_id", "part", "number", "outcomes", "edge"])

        for batch in batches:
            if batch.empty:
                continue
            user, lexeme = batch["user_id"].to_numpy(), batch["lexeme_id"].to_numpy()
            outcomes = batch["success"].to_numpy(np.uint8).tobytes()
            new = np.flatnonzero((user[1:] != user[:-1]) | (lexeme[1:] != lexeme[:-1])) + 1
            runs = [(user[a], lexeme[a], outcomes[a:b]) for a, b in pairwise([0, *new.tolist(), len(user)])]
            if held and held[:2] == runs[0][:2] and len(held[2]) < longest:
                runs[0] = (*held[:2], held[2] + runs[0][2])
            elif held:
                runs.insert(0, held)
            held = runs.pop()
            yield table(runs, False)
        if held:
            yield table([held], True)

    return cut


def _running_products(steps: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each matrix times all before it in its sequence, scaled to sum to 1, with the log of the scale.

    ``place`` counts from 0 in each sequence.  The reach of the products doubles each time.
    """
    product, log = steps.copy(), np.zeros(len(steps))
    reach, at = 1, np.flatnonzero(place >= 1)
    while len(at):
        joined = product[at - reach] @ product[at]
        total = joined.sum(axis=(1, 2))
        log[at] += log[at - reach] + np.log(total)
        product[at] = joined / total[:, None, None]
        reach *= 2
        at = at[place[at] >= reach]
    return product, log


class _Rows:
    """The rows of some pieces end to end, with what is known of each from the rows up to it."""

    def __init__(self, outcomes: list[bytes], links: list[Link], chances: Chances):
        size = np.array([len(o) for o in outcomes])
        self.good = np.frombuffer(b"".join(outcomes), np.uint8) > 0
        self.last = np.cumsum(size) - 1
        self.first = self.last - size + 1
        self.piece = np.repeat(np.arange(len(size)), size)
        self.place = np.arange(len(self.good)) - self.first[self.piece]
        self.before = np.array([link.before for link in links])
        self.after = np.array([link.after for link in links])
        _, learn, forget, guess, slip = chances
        seen = np.where(self.good[:, None], [guess, 1 - slip], [1 - guess, slip])
        self.steps = np.array([[1 - learn, learn], [forget, 1 - forget]]) * seen[:, None, :]
        # Nothing is learnt or forgotten before a chain's first row.
        self.opening = self.first[np.array([link.opens for link in links])]
        self.steps[self.opening] = np.eye(2) * seen[self.opening][:, None, :]
        self.products, self.log = _running_products(self.steps, self.place)
        self.state = np.einsum("ni,nij->nj", self.before[self.piece], self.products)
        total = self.state.sum(axis=1)
        self.state /= total[:, None]
        self.log_likelihood = (self.log + np.log(total))[self.last]

    def expected(self, count: np.ndarray) -> np.ndarray:
        """Expected cases, each piece counted ``count`` times, and the log-likelihood.

        Unknown and known at the start; the four moves between states; unknown
        and known at successes, then at failures.
        """
        size = self.last - self.first + 1
        left = (size[self.piece] - 1 - self.place)[::-1]
        rest = _running_products(self.steps[::-1].transpose(0, 2, 1), left)[0][::-1].transpose(0, 2, 1)
        rest = np.einsum("nij,nj->ni", rest, self.after[self.piece])
        after = np.roll(rest, -1, axis=0)
        after[self.last] = self.after
        before = np.roll(self.state, 1, axis=0)
        before[self.first] = self.before
        pairs = before[:, :, None] * self.steps * after[:, None, :]
        pairs *= (count[self.piece] / pairs.sum(axis=(1, 2)))[:, None, None]
        state = pairs.sum(axis=1)
        start = state[self.opening].sum(axis=0)
        good = state[self.good].sum(axis=0)
        bad = state[~self.good].sum(axis=0)
        pairs[self.opening] = 0
        return np.r_[start, pairs.sum(axis=0).ravel(), good, bad, count @ self.log_likelihood]


def _improved(cases: np.ndarray, chances: Chances) -> Chances:
    """Each chance as its share of the expected cases; one without cases stays."""
    unknown, known, stays, learnt, lost, kept, guessed, right, wrong, slipped = cases[:10]
    shares = [(known, unknown), (learnt, stays), (lost, kept), (guessed, wrong), (slipped, right)]
    return Chances(*[float(a / (a + b)) if a + b > 0 else old for (a, b), old in zip(shares, chances)])


def _slices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut so that each part has a bounded number of practice rows."""
    for batch in batches:
        part = batch["outcomes"].str.len().cumsum() // LONGEST
        for _, rows in batch.groupby(part.to_numpy()):
            yield rows


def _links(rows: pd.DataFrame, links: dict[int, Link], whole: Link) -> list[Link]:
    return [whole if pd.isna(k) else links[int(k)] for k in rows["link"]]


class MasteryModel:
    """Chains of practice rows as pieces, and the fit of their common chances."""

    def __init__(self, traces: DataFrame, longest: int = LONGEST):
        order = ["user_id", "lexeme_id", "timestamp", "trace_id"]
        rows = traces.where("p_recall is not null").select(*order, (F.col("p_recall") >= SUCCESS).alias("success"))
        parts = int(traces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        pieces = written(
            rows.select("user_id", "lexeme_id", "success").mapInPandas(
                _pieces(longest), "user_id string, lexeme_id string, part int, number int, outcomes binary, edge boolean"
            ),
            "mastery-pieces",
        )
        edges = pieces.where("edge").select(
            "part", "number", "user_id", "lexeme_id", F.octet_length("outcomes").alias("size")
        )
        chains = [list(g) for _, g in groupby(sorted(edges.collect()), lambda r: (r.user_id, r.lexeme_id))]
        chains = [c for c in chains if len(c) > 1]
        numbered = [(r.part, r.number) for c in chains for r in c]
        ids = iter(range(len(numbered)))
        #: Links of each cut chain in order, and its number of rows.
        self.chains = [([next(ids) for _ in c], sum(r.size for r in c)) for c in chains]
        links = traces.sparkSession.createDataFrame(
            [(*place, k) for k, place in enumerate(numbered)], "part int, number int, link int"
        )
        self.pieces = pieces.join(F.broadcast(links), ["part", "number"], "left")
        self.patterns = written(
            self.pieces.groupBy("outcomes", "link").agg(F.count("*").alias("n")), "mastery-patterns"
        )

    def links(self, chances: Chances) -> tuple[dict[int, Link], Link]:
        """What each piece of a cut chain is told by the others, and what holds for whole chains."""
        whole = Link(True, (1 - chances.start, chances.start), (1.0, 1.0))
        if not self.chains:
            return {}, whole
        opens = {chain[0] for chain, _ in self.chains}

        def products(batches):
            for rows in _slices(batches):
                links = [whole._replace(opens=k in opens) for k in rows["link"]]
                known = _Rows(rows["outcomes"].tolist(), links, chances)
                yield pd.DataFrame({"link": rows["link"], "m": list(known.products[known.last].reshape(-1, 4))})

        cut = self.patterns.where("link is not null").select("link", "outcomes")
        matrix = {r.link: np.reshape(r.m, (2, 2)) for r in cut.mapInPandas(products, "link int, m array<double>").collect()}
        before, after = {}, {}
        for chain, _ in self.chains:
            state, odds = np.array(whole.before), np.ones(2)
            for k in chain:
                before[k] = tuple(state.tolist())
                state = state @ matrix[k]
                state /= state.sum()
            for k in reversed(chain):
                after[k] = tuple(odds.tolist())
                odds = matrix[k] @ odds
                odds /= odds.sum()
        return {k: Link(k in opens, before[k], after[k]) for k in before}, whole

    def expected(self, chances: Chances) -> np.ndarray:
        """Expected cases over all chains, and last their log-likelihood."""
        links, whole = self.links(chances)

        def cases(batches):
            total = np.zeros(11)
            for rows in _slices(batches):
                known = _Rows(rows["outcomes"].tolist(), _links(rows, links, whole), chances)
                total += known.expected(rows["n"].to_numpy(float))
            yield pd.DataFrame({"cases": [total]})

        parts = self.patterns.mapInPandas(cases, "cases array<double>").collect()
        # An exact sum doesn't depend on the order in which tasks end.
        return np.array([math.fsum(c) for c in zip(*[r.cases for r in parts])]) if parts else np.zeros(11)

    def fit(self, rounds: int = 20, chances: Chances = Chances()) -> list[tuple[Chances, float]]:
        """The chances before the first round and after each, with their log-likelihood."""
        steps = []
        for _ in range(rounds + 1):
            cases = self.expected(chances)
            steps.append((chances, float(cases[-1])))
            chances = _improved(cases, chances)
        return steps

    def known(self, chances: Chances) -> DataFrame:
        """Per learner and word: its rows, and the chance that the word is known at the last one."""
        links, whole = self.links(chances)
        ends = {chain[-1]: size for chain, size in self.chains}

        def last(batches):
            for rows in _slices(batches):
                rows = rows[[pd.isna(k) or k in ends for k in rows["link"]]]
                if rows.empty:
                    continue
                state = _Rows(rows["outcomes"].tolist(), _links(rows, links, whole), chances)
                sizes = [len(o) if pd.isna(k) else ends[k] for o, k in zip(rows["outcomes"], rows["link"])]
                yield pd.DataFrame(
                    {
                        "user_id": rows["user_id"],
                        "lexeme_id": rows["lexeme_id"],
                        "n_rows": sizes,
                        "p_known": state.state[state.last, 1],
                    }
                )

        columns = "user_id string, lexeme_id string, n_rows bigint, p_known double"
        return self.pieces.select("user_id", "lexeme_id", "outcomes", "link").mapInPandas(last, columns)
