"""A small causal self-attention model that reads tokens and predicts the next one, in numpy.

One layer: each position attends to itself and the positions before it in its
window, and a tanh layer over the token and what it attends to predicts the next
token. Frequent tokens are predicted one by one, the others by their class, then
their row and column in a square table. Windows overlap by ``CONTEXT`` positions that
are only looked at, so every token is scored exactly once.
"""

from __future__ import annotations

import numpy as np

CONTEXT, SCORED = 8, 24
WINDOW = CONTEXT + SCORED
WIDTH, HIDDEN = 16, 32
BOUND = np.float32(50)
#: Token and class 0 ends a text and stands before its first token; PAD fills windows and is never attended to.
END, PAD = 0, 1
#: Class of all tokens without a class of their own.
RARE = 2
#: Logit of what never follows.
NEVER = np.float32(-1e4)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and the text of each window; each text's tokens end with END.

    A text's windows depend on that text alone. Targets past its end are PAD.
    """
    counts = np.array([-(-len(t) // SCORED) for t in texts], np.int64)
    space = CONTEXT + counts * SCORED + 1
    first = np.cumsum(space) - space
    stream = np.full(int(space.sum()), PAD, np.int64)
    for at, text in zip(first + CONTEXT, texts, strict=True):
        stream[at] = END
        stream[at + 1:at + 1 + len(text)] = text
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = first[owner] + nth * SCORED
    inputs = stream[start[:, None] + np.arange(WINDOW)]
    return inputs, stream[start[:, None] + np.arange(CONTEXT + 1, WINDOW + 1)], owner


def log_shares(logits: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """Natural log of each row's softmax at its goal. Changes ``logits``."""
    chosen = logits[np.arange(len(logits)), goal]
    np.exp(logits, out=logits)
    return chosen - np.log(logits @ np.ones(logits.shape[1], np.float32))


def misses(logits: np.ndarray, goal: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Weighted loss of each row's softmax at its goal, and its gradient by logit. Changes ``logits``."""
    np.exp(logits, out=logits)
    share = 1 / (logits @ np.ones(logits.shape[1], np.float32))
    chosen = np.arange(0, logits.size, logits.shape[1]) + goal
    loss = -float(np.log(logits.take(chosen) * share + np.float32(1e-30)) @ weight)
    logits *= (share * weight)[:, None]
    logits.reshape(-1)[chosen] -= weight
    return loss, logits


class Attention:
    """Parameters, forward pass and training.

    ``classes`` has the class of each token, END and PAD first. Every token has an
    embedding of its own. Tokens of the class RARE lie in a table whose row and column
    are predicted from the context too, starting from ``within``: the log share of
    each token in its class (by default equal shares).
    """

    def __init__(self, classes: np.ndarray, seed: int = 1, within: np.ndarray | None = None) -> None:
        self.classes = classes
        rare = np.flatnonzero(classes == RARE)
        self.side = max(1, int(np.ceil(np.sqrt(len(rare)))))
        self.nth = np.zeros(len(classes), np.int64)
        self.nth[rare] = np.arange(len(rare))
        cells = np.full(self.side * max(1, -(-len(rare) // self.side)), NEVER)
        cells[:len(rare)] = 0 if within is None else within[rare]
        self.cells = cells.reshape(-1, self.side)
        self.rows = np.log(np.exp(self.cells).sum(axis=1) + np.float32(1e-30))
        self.cells = np.maximum(self.cells - self.rows[:, None], NEVER)
        draw = np.random.default_rng(seed)
        shapes = {"token": (len(classes), WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
                  "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (2 * WIDTH, HIDDEN),
                  "out": (HIDDEN + 1, int(classes.max()) + 1),
                  "row": (HIDDEN + 1, len(self.rows)), "column": (HIDDEN + 1, self.side)}
        self.w = {name: (draw.normal(size=shape) / np.sqrt(shape[0] if name not in ("token", "place") else 4)
                         ).astype(np.float32) for name, shape in shapes.items()}
        self.w["mix_bias"] = np.zeros(HIDDEN, np.float32)
        self.w["row"][:], self.w["column"][:] = 0, 0
        later = np.arange(WINDOW)[None] > np.arange(CONTEXT, WINDOW)[:, None]
        self.mask = np.where(later, np.float32(-1e4), np.float32(0))

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each step found; small matrices that follow each other are multiplied first."""
        w = self.w
        x = w["token"].take(inputs, 0)
        x += w["place"]
        own = x[:, CONTEXT:]
        asked = own @ (w["query"] @ w["key"].T / np.float32(np.sqrt(WIDTH)))
        share = asked @ x.transpose(0, 2, 1)
        np.clip(share, -BOUND, BOUND, out=share)  # so that no power overflows
        share += self.mask
        share[inputs[:, 0] == PAD, :, :CONTEXT] = NEVER  # nothing comes before a text
        np.exp(share, out=share)
        scale = 1 / (share @ np.ones((WINDOW, 1), np.float32))
        both = np.concatenate([own, (share @ x) * scale], 2).reshape(-1, 2 * WIDTH)
        inner = both @ np.concatenate([w["mix"][:WIDTH], w["value"] @ w["mix"][WIDTH:]])
        inner += w["mix_bias"]
        hidden = np.ones((len(both), HIDDEN + 1), np.float32)  # the last one carries the bias
        np.tanh(inner, out=hidden[:, :-1])
        return x, asked, share, scale, both, hidden

    def _in_table(self, hidden: np.ndarray, goal: np.ndarray) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """By parameter, the logits and goals of the rows and columns of rare targets."""
        row, column = np.divmod(self.nth[goal], self.side)
        rows, columns = hidden @ self.w["row"], hidden @ self.w["column"]
        rows += self.rows
        columns += self.cells.take(row, 0)
        return [("row", rows, row), ("column", columns, column)]

    def log_p(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target; 0 where it is PAD."""
        hidden, goal = self._forward(inputs)[-1], targets.ravel()
        classes, logits = self.classes[goal], hidden @ self.w["out"]
        logits[:, PAD] = NEVER
        found = log_shares(logits, classes)
        rare = np.flatnonzero(classes == RARE)
        for _, logits, place in self._in_table(hidden.take(rare, 0), goal[rare]):
            found[rare] += log_shares(logits, place)
        return np.where(targets == PAD, 0, found.reshape(targets.shape))

    def read_gradients(self, inputs: np.ndarray, targets: np.ndarray
                       ) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
        """Mean loss, the tokens read, and the gradient by parameter: of the embeddings, only of those tokens'."""
        w = self.w
        x, asked, share, scale, both, hidden = self._forward(inputs)
        goal = targets.ravel()
        weight = (goal != PAD).astype(np.float32)
        weight /= max(1, np.count_nonzero(weight))
        classes, logits = self.classes[goal], hidden @ w["out"]
        logits[:, PAD] = NEVER
        loss, p = misses(logits, classes, weight)
        grad, d_hidden = {"out": hidden.T @ p}, p @ w["out"].T
        rare = np.flatnonzero(classes == RARE)
        seen, d_rare = hidden.take(rare, 0), d_hidden.take(rare, 0)
        for name, logits, place in self._in_table(seen, goal[rare]):
            more, p = misses(logits, place, weight[rare])
            loss += more
            grad[name] = seen.T @ p
            d_rare += p @ w[name].T
        d_hidden[rare] = d_rare
        hidden *= hidden
        np.subtract(1, hidden, out=hidden)
        hidden *= d_hidden
        inner = np.ascontiguousarray(hidden[:, :-1])
        by_own, by_seen = np.split(both.T @ inner, 2)
        late = w["mix"][WIDTH:]
        grad |= {"mix": np.concatenate([by_own, w["value"].T @ by_seen]), "value": by_seen @ late.T,
                 "mix_bias": np.ones(len(inner), np.float32) @ inner}
        d_own = (inner @ w["mix"][:WIDTH].T).reshape(len(inputs), SCORED, WIDTH)
        d_seen = (inner @ (w["value"] @ late).T).reshape(d_own.shape)
        d_seen *= scale
        d_score = d_seen @ x.transpose(0, 2, 1)
        d_score -= (d_seen * both.reshape(*d_own.shape[:2], -1)[..., WIDTH:]) @ np.ones((WIDTH, 1), np.float32)
        d_score *= share
        d_asked = (d_score @ x).reshape(-1, WIDTH)
        match = both[:, :WIDTH].T @ d_asked / np.float32(np.sqrt(WIDTH))
        grad |= {"query": match @ w["key"], "key": match.T @ w["query"]}
        d_own += (d_asked @ (w["key"] @ w["query"].T / np.float32(np.sqrt(WIDTH)))).reshape(d_own.shape)
        d_x = share.transpose(0, 2, 1) @ d_seen
        d_x += d_score.transpose(0, 2, 1) @ asked
        d_x[:, CONTEXT:] += d_own
        grad["place"] = d_x.sum(axis=0)
        token = inputs.ravel().astype(np.min_scalar_type(len(w["token"])))  # short numbers are sorted faster
        order = np.argsort(token, kind="stable")
        token = token[order]
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        grad["token"] = np.add.reduceat(d_x.reshape(-1, WIDTH).take(order, 0), first, axis=0)
        return loss, token[first], grad

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss and its gradient by parameter."""
        loss, read, grad = self.read_gradients(inputs, targets)
        token = np.zeros_like(self.w["token"])
        token[read] = grad["token"]
        return loss, grad | {"token": token}

    def train(self, texts: list[np.ndarray], steps: int, batch: int = 64, rate: float = 0.01,
              seed: int = 2) -> "Attention":
        """Adam over random windows of ``texts``, with a rate that falls to zero."""
        inputs, targets, _ = windows(texts)
        seen = np.bincount(self.classes[targets].ravel(), minlength=self.w["out"].shape[1]) + 0.5
        self.w["out"][-1] = np.log(seen / seen.sum())
        adam, draw = Adam(self), np.random.default_rng(seed)
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(inputs), batch)
            adam.step(inputs[rows], targets[rows], rate * (1 - step / (steps + 1)))
        return self


class Adam:
    """Adam steps on a model; of the embeddings only those that were read move.

    The other parameters lie in one array from then on, so that one step moves them all.
    """

    def __init__(self, model: Attention) -> None:
        self.model, self.steps = model, 0
        self.names = [k for k in model.w if k != "token"]
        self.rest = np.concatenate([model.w[k].ravel() for k in self.names])
        self.most = np.full(len(self.rest), np.inf, np.float32)
        at = 0
        for k in self.names:
            size, shape = model.w[k].size, model.w[k].shape
            model.w[k] = self.rest[at:at + size].reshape(shape)
            if k in ("out", "row", "column"):
                self.most[at:at + size - shape[1]] = 1  # so that no power overflows
            at += size
        self.of_token = [np.zeros_like(model.w["token"]) for _ in range(2)]
        self.of_rest = [np.zeros_like(self.rest) for _ in range(2)]

    def _change(self, g: np.ndarray, first: np.ndarray, second: np.ndarray, rate: float) -> np.ndarray:
        """What to take off parameters with gradient ``g``; brings their two moments up to date."""
        first += np.float32(0.1) * (g - first)
        second += np.float32(0.01) * (g * g - second)
        size = np.sqrt(second * np.float32(1 / (1 - 0.99 ** self.steps)))
        size += np.float32(1e-8)
        np.divide(first, size, out=size)
        size *= np.float32(rate / (1 - 0.9 ** self.steps))
        return size

    def step(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        self.steps += 1
        _, read, grad = self.model.read_gradients(inputs, targets)
        first, second = (moment.take(read, 0) for moment in self.of_token)
        self.model.w["token"][read] -= self._change(grad["token"], first, second, rate)
        self.of_token[0][read], self.of_token[1][read] = first, second
        self.rest -= self._change(np.concatenate([grad[k].ravel() for k in self.names]), *self.of_rest, rate)
        np.clip(self.rest, -self.most, self.most, out=self.rest)
