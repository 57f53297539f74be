"""A small gated recurrent network over numbered tokens, in numpy.

Sequences end with token 0, which also stands before the first word: reading it clears the state. Many
sequences run side by side in lanes, one after another, and the state is carried from window to window.

The output is factored: a softmax over classes, then one over the members of the class. The first tokens are
classes of their own; each GROUP of tokens after them is a class.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
WINDOW = 24
#: Tokens that share a class.
GROUP = 64


def in_lanes(lengths: np.ndarray, count: int) -> list[list[int]]:
    """Deal sequences out to ``count`` lanes of about equal length; the longest lane first."""
    lanes: list[list[int]] = [[] for _ in range(count)]
    loads = [(0, lane) for lane in range(count)]
    for sequence in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        lanes[lane].append(sequence)
        heapq.heapreplace(loads, (load + int(lengths[sequence]), lane))
    order = sorted(loads, key=lambda x: (-x[0], x[1]))
    return [lanes[lane] for load, lane in order if load]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    result = 0.5 * x
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums of short rows, as a product because that is faster."""
    return x @ np.ones(x.shape[1], x.dtype)


def _excess(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The softmax of each row, less 1 at the chosen place: the gradient of its loss. It takes the place of ``scores``."""
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= _row_sums(scores)[:, None]
    scores[np.arange(len(scores)), chosen] -= 1
    return scores


class GatedNetwork:
    """``read`` holds a vector for each token, ``enter`` its way to the three gates, ``carry`` the state's.

    ``write`` and ``usual`` give the next class, ``name`` and ``often`` the member of each class that is a group.
    """

    SHAPES = ("read", "enter", "carry", "write", "usual", "name", "often")

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        #: Tokens that are classes of their own.
        self.single = len(weights["usual"]) - len(weights["often"])

    @classmethod
    def new(cls, shares: np.ndarray, grouped: np.ndarray | None = None, seed: int = 3) -> GatedNetwork:
        """Start from the tokens' overall shares: of those that are classes, and of those in groups."""
        random = np.random.default_rng(seed)
        grouped = np.zeros(0) if grouped is None else grouped
        groups = -(-len(grouped) // GROUP)
        members = np.append(grouped, np.zeros(groups * GROUP - len(grouped))).reshape(groups, GROUP)
        classes = np.concatenate([shares, members.sum(1)])
        sizes = {
            "read": (len(shares) + len(grouped), HIDDEN),
            "enter": (HIDDEN, 3 * HIDDEN),
            "carry": (HIDDEN, 3 * HIDDEN),
            "write": (HIDDEN, len(classes)),
            "name": (groups, HIDDEN, GROUP),
        }
        weights = {name: random.normal(0, 0.5 if name == "read" else 0.15, size).astype(np.float32) for name, size in sizes.items()}
        # Places of the last group that no token has get no probability.
        inside = np.where(members > 0, np.log(np.maximum(members, 1e-30) / np.maximum(members.sum(1, keepdims=True), 1e-30)), -1e4)
        return cls(weights | {"usual": np.log(np.maximum(classes, 1e-9)).astype(np.float32), "often": inside.astype(np.float32)})

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[name].ravel() for name in self.SHAPES])

    def like(self, flat: np.ndarray) -> GatedNetwork:
        """A network of this one's shape with other weights."""
        cuts = np.cumsum([self.weights[name].size for name in self.SHAPES])[:-1]
        parts = zip(self.SHAPES, np.split(flat.astype(np.float32), cuts), strict=True)
        return GatedNetwork({name: part.reshape(self.weights[name].shape) for name, part in parts})

    def _run(self, state: np.ndarray, before: np.ndarray, keep: np.ndarray | None = None) -> np.ndarray:
        """States after each step of ``before`` (steps x lanes: the tokens that were read).

        ``keep`` takes what the gradients need of each step: the state before it, what it held, both gates and the new part.
        """
        carry, entered = self.weights["carry"], self.weights["read"][before] @ self.weights["enter"]
        states = np.empty((*before.shape, HIDDEN), state.dtype)
        going = (before != 0)[:, :, None]
        for step, given in enumerate(entered):
            state = state * going[step]
            held = state @ carry
            gates = _sigmoid(given[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
            if keep is not None:
                for place, part in enumerate((state, held[:, 2 * HIDDEN :], reset, update, new)):
                    keep[place, step] = part
            state = np.subtract(state, new, out=states[step])
            state *= update
            state += new
        return states

    def _classes(self, tokens: np.ndarray) -> np.ndarray:
        wide = tokens.astype(np.int64)
        return np.where(wide < self.single, wide, self.single + (wide - self.single) // GROUP)

    def _members(self, states: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """For steps whose next token is in a group: their places by group, the member, scores of all members, and each group's part."""
        places = np.flatnonzero(following >= self.single)
        group, member = np.divmod(following[places].astype(np.int64) - self.single, GROUP)
        order = np.argsort(group, kind="stable")
        places, group, member = places[order], group[order], member[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist() if len(group) else []
        parts = [(int(group[a]), a, z) for a, z in zip(cuts, cuts[1:], strict=False)]
        read, scores = states[places], np.empty((len(places), GROUP), states.dtype)
        for g, a, z in parts:
            np.matmul(read[a:z], self.weights["name"][g], out=scores[a:z])
        scores += self.weights["often"][group]
        return places, member, scores, parts

    def log_likelihoods(self, sequences: list[np.ndarray], lanes: int = 256) -> np.ndarray:
        """Natural logarithm of each whole sequence's probability."""
        lengths, result = np.array([len(s) for s in sequences], np.int64), np.zeros(len(sequences))
        dealt = in_lanes(lengths, min(lanes, max(1, len(sequences))))
        loads = np.array([lengths[lane].sum() for lane in dealt])
        tokens = np.zeros((loads.max(initial=0) + 1, len(dealt)), np.uint16)
        for at, lane in enumerate(dealt):
            tokens[1 : loads[at] + 1, at] = np.concatenate([sequences[s] for s in lane])
        found = np.zeros((len(tokens) - 1, len(dealt)), np.float32)
        state = np.zeros((len(dealt), HIDDEN), np.float32)
        for start in range(0, len(found), WINDOW):
            active = int(np.searchsorted(-loads, -start))
            window = tokens[start : start + WINDOW + 1, :active]
            states = self._run(state[:active], window[:-1])
            state = states[-1]
            flat, following = states.reshape(-1, HIDDEN), window[1:].ravel()
            scores = flat @ self.weights["write"]
            scores += self.weights["usual"]
            logs = scores[np.arange(len(scores)), self._classes(following)]
            logs -= np.log(_row_sums(np.exp(scores, out=scores)))
            places, member, scores, _ = self._members(flat, following)
            inside = scores[np.arange(len(scores)), member]
            logs[places] += inside - np.log(_row_sums(np.exp(scores, out=scores)))
            found[start : start + WINDOW, :active] = logs.reshape(-1, active)
        for at, lane in enumerate(dealt):
            starts = np.cumsum(lengths[lane]) - lengths[lane]
            result[lane] = np.add.reduceat(found[: loads[at], at].astype(np.float64), starts)
        return result

    def gradients(self, state: np.ndarray, window: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over a window, not beyond its start, and the last state."""
        kept = np.empty((5, len(window) - 1, *state.shape), state.dtype)
        states = self._run(state, window[:-1], kept)
        flat, following = states.reshape(-1, HIDDEN), window[1:].ravel()
        scores = flat @ self.weights["write"]
        scores += self.weights["usual"]
        wrong = _excess(scores, self._classes(following))
        wrong /= len(flat)
        into = wrong @ self.weights["write"].T
        places, member, scores, parts = self._members(flat, following)
        inside, there = _excess(scores, member), flat[places]
        inside /= len(flat)
        name, often = np.zeros_like(self.weights["name"]), np.zeros_like(self.weights["often"])
        below = np.empty_like(there)
        for g, a, z in parts:
            np.matmul(there[a:z].T, inside[a:z], out=name[g])
            np.matmul(inside[a:z], self.weights["name"][g].T, out=below[a:z])
        if parts:
            often[[g for g, _, _ in parts]] = np.add.reduceat(inside, [a for _, a, _ in parts])
        into[places] += below
        into = into.reshape(states.shape)
        # Only the gradient itself passes from step to step; what it is multiplied by is known for all steps at once.
        entered, held, reset, update, new = kept
        rest = 1 - update
        fresh = rest * (1 - new * new)
        slopes = np.empty((*rest.shape[:2], 3, HIDDEN), state.dtype)
        np.multiply(fresh, reset, out=slopes[:, :, 2])
        np.multiply(slopes[:, :, 2], held * (1 - reset), out=slopes[:, :, 0])
        np.multiply(entered - new, update * rest, out=slopes[:, :, 1])
        through, going = np.empty_like(slopes), (window[:-1] != 0)[:, :, None]
        across, update = self.weights["carry"].T.copy(), update * going
        back = np.zeros_like(state)
        for step in range(len(into) - 1, -1, -1):
            back = into[step] = into[step] + back
            np.multiply(back[:, None], slopes[step], out=through[step])
            back = back * update[step] + (through[step].reshape(len(state), -1) @ across) * going[step]
        gates = through.copy()
        np.multiply(into, fresh, out=gates[:, :, 2])
        # Steps of the same token are summed side by side, which is faster than adding each to its row.
        before, entering = window[:-1].ravel(), gates.reshape(-1, 3 * HIDDEN)
        order = np.argsort(before, kind="stable")
        tokens, starts = np.unique(before[order], return_index=True)
        read = np.zeros_like(self.weights["read"])
        read[tokens] = np.add.reduceat((entering @ self.weights["enter"].T)[order], starts)
        enter = self.weights["read"][before].T @ entering
        carry = entered.reshape(-1, HIDDEN).T @ through.reshape(-1, 3 * HIDDEN)
        found = {"read": read, "enter": enter, "carry": carry, "write": flat.T @ wrong, "usual": wrong.sum(0), "name": name, "often": often}
        return found, states[-1]

    def trained(self, sequences: list[np.ndarray], rate: float, lanes: int = 64) -> GatedNetwork:
        """One pass over the sequences with truncated backpropagation and Adam steps; the rate falls to a tenth.

        The sequences are joined in random order and cut into equal lanes, wherever that falls. Lanes may
        share a token with the next one, so that none is left over.
        """
        weights = {name: w.copy() for name, w in self.weights.items()}
        model = GatedNetwork(weights)
        if not sequences:
            return model
        order = np.random.default_rng(5).permutation(len(sequences))
        joined = np.concatenate([np.zeros(1, np.uint16), *(sequences[s] for s in order)])
        count = len(joined) - 1
        lanes = max(1, min(lanes, count // WINDOW))
        longest = -(-count // lanes)
        tokens = joined[np.arange(longest + 1)[:, None] + np.arange(lanes) * count // lanes]
        mean, square = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
        state, steps = np.zeros((lanes, HIDDEN), np.float32), range(0, longest, WINDOW)
        for n, start in enumerate(steps, 1):
            found, state = model.gradients(state, tokens[start : start + WINDOW + 1])
            now = float(rate * (1 - 0.9 * n / len(steps)) * np.sqrt(1 - 0.99**n) / (1 - 0.9**n))
            for name, gradient in found.items():
                # In place, for new arrays of this size take longer than the arithmetic. The running means are kept
                # 10 and 100 times as large, which their quotient cancels out.
                mean[name] *= 0.9
                mean[name] += gradient
                square[name] *= 0.99
                np.square(gradient, out=gradient)
                square[name] += gradient
                np.sqrt(square[name], out=gradient)
                gradient += 1e-7
                np.divide(mean[name], gradient, out=gradient)
                gradient *= now
                weights[name] -= gradient
        return model
