"""Combining votes of unreliable labellers without true labels."""

from __future__ import annotations

import numpy as np


def combine_votes(votes: np.ndarray, counts: np.ndarray, prior: float, start: tuple[float, float] = (0.8, 0.8)) -> np.ndarray:
    """Probability of class 1 for each distinct pattern of votes, by expectation-maximisation.

    `votes` has a row for each pattern and a column for each labeller, with 1, 0 or -1 for no
    vote; `counts` says how often a pattern occurs. Every labeller has its own rates of right
    votes on class 0 and on class 1, beginning at `start`. `prior` is the first guess of the
    share of class 1.
    """
    ones, zeros = (votes == 1).astype(float), (votes == 0).astype(float)
    first = np.repeat(np.array(start)[:, None], votes.shape[1], 1)
    right = first  # chance of a vote for the true class, of 0 and of 1
    share, belief = prior, np.full(len(votes), prior)
    while True:
        log_one = np.log(share) + ones @ np.log(right[1]) + zeros @ np.log(1 - right[1])
        log_zero = np.log(1 - share) + zeros @ np.log(right[0]) + ones @ np.log(1 - right[0])
        before, belief = belief, 1 / (1 + np.exp(np.clip(log_zero - log_one, -50, 50)))
        if np.abs(belief - before).max(initial=0) < 1e-4:
            break
        one, zero = counts * belief, counts * (1 - belief)
        # Two earlier right and wrong votes on either side keep rates of rare votes in bounds.
        right = np.stack([(zero @ zeros + 2 * first[0]) / (zero @ (ones + zeros) + 2), (one @ ones + 2 * first[1]) / (one @ (ones + zeros) + 2)])
        right = np.clip(right, 0.02, 0.999)
        share = np.clip(one.sum() / max(counts.sum(), 1), 0.001, 0.999)
    return belief
