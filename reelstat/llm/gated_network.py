"""A small gated recurrent network over word symbols, in numpy: scoring and training.

A word is predicted in two steps: its class among all classes, then, for
frequent words, its slot among the SLOTS words of the class. Texts lie one after
the other in lanes that advance together, so that each step is one matrix
product; the state starts anew with every text and is carried from window to
window, however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heapreplace

import numpy as np

#: Frequent words that share a class.
SLOTS = 64
#: Steps between two updates in training, and that are scored together.
WINDOW = 32
#: Lanes of texts that are scored side by side, and in training at least.
LANES, TRAIN_LANES = 256, 64
#: Updates that training makes at least before it takes more lanes, which cost less for each token.
UPDATES = 100
#: Symbols whose gradients are added up together, and weights that are updated together.
BLOCK, PIECE = 32, 32768
#: Logits are cut off here, far above what training reaches, so that no exponential overflows.
HIGHEST = np.float32(80)


@dataclass
class Network:
    """Weights by name; ``recurrent`` and ``symbols`` hold the update gate, the reset gate and the candidate side by side."""

    symbols: np.ndarray
    recurrent: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    slot_weights: np.ndarray
    slot_bias: np.ndarray

    NAMES = ("symbols", "recurrent", "class_weights", "class_bias", "slot_weights", "slot_bias")

    @classmethod
    def initial(cls, symbols: int, units: int, class_bias: np.ndarray, slot_bias: np.ndarray, seed: int) -> Network:
        """A network that predicts what the biases say until it has learned."""
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(units)).astype(np.float32)
        return cls(
            normal(symbols, 3 * units),
            normal(units, 3 * units),
            np.zeros((units, len(class_bias)), np.float32),
            class_bias.astype(np.float32),
            np.zeros((len(slot_bias), units, SLOTS), np.float32),
            slot_bias.astype(np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, name) for name in self.NAMES]

    def over(self, values: np.ndarray) -> Network:
        """A network of the same shape whose weights are parts of one array."""
        parts = np.split(values, np.cumsum([weight.size for weight in self.weights()])[:-1])
        return Network(*(part.reshape(weight.shape) for part, weight in zip(parts, self.weights())))


def _apart(weights: np.ndarray) -> np.ndarray:
    """A copy with the gates and the candidate one after the other, not side by side, so that each step works on unbroken memory."""
    return weights.reshape(len(weights), 3, -1).swapaxes(0, 1).copy()


def _advance(network: Network, state: np.ndarray, symbols: np.ndarray, anew: np.ndarray, keep: bool = True) -> tuple[np.ndarray, ...]:
    """The state after a window and, for each step, the state before it, what that adds to the inputs (with ``keep``), and the gates with the candidate."""
    table, recurrent = _apart(network.symbols), _apart(network.recurrent)
    # The logistic function is computed by way of tanh, which takes half the input.
    table[:2] *= 0.5
    recurrent[:2] *= 0.5
    parts = table.take(symbols, axis=1)
    own, before = np.empty_like(parts if keep else parts[:, :1]), np.empty_like(parts[0])
    half, starts = parts.dtype.type(0.5), anew.any(axis=1).tolist()
    for step, start in enumerate(starts):
        last, added, gates, candidate = before[step], own[:, step if keep else 0], parts[:2, step], parts[2, step]
        last[:] = state
        if start:
            last[anew[step]] = 0
        np.matmul(last, recurrent, out=added)
        gates += added[:2]
        np.tanh(gates, out=gates)
        gates *= half
        gates += half
        candidate += gates[1] * added[2]
        np.tanh(candidate, out=candidate)
        state = last - candidate
        state *= gates[0]
        state += candidate
    return state, before, own, parts


def _with_bias(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Weights with the bias as a last row, for states that end in a one."""
    return np.concatenate([weights, bias[..., None, :]], axis=-2)


def _with_one(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states, np.ones((len(states), 1), states.dtype)], axis=1)


def _exponentials(states: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exponentials of the logits, their sums, and the logarithm of the wanted output's share of them."""
    logits = states @ weights
    chosen = logits[np.arange(len(logits)), wanted]
    if logits.max(initial=0) > HIGHEST:
        np.minimum(logits, HIGHEST, out=logits)
    np.exp(logits, out=logits)
    sums = logits @ np.ones(logits.shape[1], logits.dtype)
    return logits, sums, chosen - np.log(sums)


def _by_class(classes: np.ndarray, slots: np.ndarray, count: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """All places, those with a slot first and ordered by class, and the part of each class that occurs."""
    keys = np.where(slots >= 0, classes, count).astype(np.int16)
    order = np.argsort(keys, kind="stable")
    edges = np.searchsorted(keys[order], np.arange(count + 1))
    return order, [(group, slice(edges[group], edges[group + 1])) for group in range(count) if edges[group] < edges[group + 1]]


def _natural_logs(network: Network, states: np.ndarray, classes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Log-probability of each token's class, and slot if it has one, given the state before it."""
    order, groups = _by_class(classes, slots, len(network.slot_bias))
    states, classes, slots = _with_one(states.take(order, axis=0)), classes[order], slots[order]
    found = _exponentials(states, _with_bias(network.class_weights, network.class_bias), classes)[2]
    slot_weights = _with_bias(network.slot_weights, network.slot_bias)
    for group, part in groups:
        found[part] += _exponentials(states[part], slot_weights[group], slots[part])[2]
    logs = np.empty_like(found)
    logs[order] = found
    return logs


def deal_into_lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Texts dealt into lanes of nearly equal length, the longest lane first; each goes to the shortest lane so far."""
    lanes = int(max(1, min(most, lengths.sum() // max(1, lengths.max(initial=0)))))
    filled = [(0, lane) for lane in range(lanes)]
    heapify(filled)
    dealt: list[list[int]] = [[] for _ in range(lanes)]
    for text in np.argsort(-lengths, kind="stable").tolist():
        length, lane = filled[0]
        dealt[lane].append(text)
        heapreplace(filled, (length + int(lengths[text]), lane))
    return [dealt[lane] for _, lane in sorted(filled, reverse=True) if dealt[lane]]


def _laid_out(tokens: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray, list[list[int]], np.ndarray]:
    """Tokens by step and lane, where texts start, which texts each lane holds, and the lanes' lengths."""
    lanes = deal_into_lanes(np.array([len(text) for text in tokens]), most)
    sizes = np.array([sum(len(tokens[text]) for text in lane) for lane in lanes])
    grid, fresh = np.zeros((sizes.max(), len(lanes)), np.int32), np.zeros((sizes.max(), len(lanes)), bool)
    for number, lane in enumerate(lanes):
        grid[: sizes[number], number] = np.concatenate([tokens[text] for text in lane])
        fresh[np.cumsum([0] + [len(tokens[text]) for text in lane[:-1]]), number] = True
    return grid, fresh, lanes, sizes


def score_texts(network: Network, tokens: list[np.ndarray], coding: np.ndarray) -> np.ndarray:
    """The natural log-probability of each text's classes and slots.

    ``tokens`` are rows of ``coding``, which has the symbol, the class and the
    slot (-1 without one) of every token. No text may be empty.
    """
    if not tokens:
        return np.zeros(0)
    grid, fresh, lanes, sizes = _laid_out(tokens, LANES)
    logs = np.zeros(grid.shape)
    state = np.zeros((len(lanes), network.recurrent.shape[0]), np.float32)
    for start in range(0, len(grid), WINDOW):
        # The longest lanes come first, so those that go on are the first ones.
        going = int(np.searchsorted(-sizes, -start))
        part, anew = grid[start : start + WINDOW, :going], fresh[start : start + WINDOW, :going]
        symbols, classes, slots = (coding[part, column] for column in range(3))
        state, before = _advance(network, state[:going], symbols, anew, keep=False)[:2]
        logs[start : start + WINDOW, :going] = _natural_logs(network, before.reshape(-1, state.shape[1]), classes.ravel(), slots.ravel()).reshape(part.shape)
    scores = np.empty(len(tokens))
    for number, lane in enumerate(lanes):
        starts = np.cumsum([0] + [len(tokens[text]) for text in lane[:-1]])
        scores[lane] = np.add.reduceat(logs[: sizes[number], number], starts)
    return scores


def _errors(states: np.ndarray, weights: np.ndarray, wanted: np.ndarray, counted: int) -> tuple[np.ndarray, float]:
    """The gradient of the mean loss over ``counted`` places by the logits, and the sum of these places' losses."""
    errors, sums, logs = _exponentials(states, weights, wanted)
    sums *= counted
    errors /= sums[:, None]
    errors[np.arange(len(errors)), wanted] -= errors.dtype.type(1 / counted)
    return errors, -float(logs.sum())


def _sums_by_symbol(rows: np.ndarray, symbols: np.ndarray, out: np.ndarray) -> None:
    """Add up the last columns of the rows of each symbol, by matrix products that tell the symbols of a block apart."""
    symbols = symbols.astype(np.int16)
    order = np.argsort(symbols, kind="stable")
    rows, symbols = rows.take(order, axis=0), symbols[order]
    edges = np.searchsorted(symbols, np.arange(0, len(out) + BLOCK, BLOCK))
    own = np.zeros((len(rows), BLOCK), rows.dtype)
    own[np.arange(len(rows)), symbols % BLOCK] = 1
    for number, (start, end) in enumerate(zip(edges, edges[1:])):
        block = out[number * BLOCK : (number + 1) * BLOCK]
        np.matmul(own[start:end, : len(block)].T, rows[start:end, -out.shape[1] :], out=block)


def gradients(
    network: Network,
    state: np.ndarray,
    part: np.ndarray,
    anew: np.ndarray,
    coding: np.ndarray,
    filled: np.ndarray | None = None,
    found: Network | None = None,
) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Gradients of the mean loss over one window, the state after it and the loss; nothing flows back before the window.

    Only places that are ``filled`` count, by default all; others come last in
    their lane. The gradients are written to the arrays of ``found``, if given.
    """
    units = state.shape[1]
    found = found or Network(*map(np.empty_like, network.weights()))
    symbols, places = coding[part, 0], np.arange(part.size) if filled is None else np.flatnonzero(filled)
    state, before, own, (update, reset, candidate) = _advance(network, state, symbols, anew)

    flat, codes = before.reshape(-1, units), part.ravel()[places]
    classes, slots = coding[codes, 1], coding[codes, 2]
    order, groups = _by_class(classes, slots, len(network.slot_bias))
    places, classes, slots, counted = places[order], classes[order], slots[order], len(places)
    states = _with_one(flat.take(places, axis=0))
    errors, loss = _errors(states, _with_bias(network.class_weights, network.class_bias), classes, counted)
    sums = states.T @ errors
    found.class_weights[:], found.class_bias[:] = sums[:-1], sums[-1]
    from_outputs = errors @ network.class_weights.T.copy()
    slot_weights, to_slots = _with_bias(network.slot_weights, network.slot_bias), network.slot_weights.swapaxes(1, 2).copy()
    found.slot_weights[:], found.slot_bias[:] = 0, 0
    for group, own_part in groups:
        errors, more = _errors(states[own_part], slot_weights[group], slots[own_part], counted)
        loss += more
        sums = states[own_part].T @ errors
        found.slot_weights[group], found.slot_bias[group] = sums[:-1], sums[-1]
        from_outputs[own_part] += errors @ to_slots[group]
    to_states = np.zeros_like(flat)
    to_states[places] = from_outputs
    to_states = to_states.reshape(before.shape)

    # What flows back through a step is scaled by factors that are known for the whole window.
    inputs = np.empty((4, *before.shape), before.dtype)
    by_state, to_update, to_reset, to_candidate = inputs
    rest = 1 - update
    np.subtract(before, candidate, out=to_update)
    to_update *= update
    to_update *= rest
    np.multiply(candidate, candidate, out=to_candidate)
    np.subtract(1, to_candidate, out=to_candidate)
    to_candidate *= rest
    np.multiply(to_candidate, reset, out=by_state)
    np.subtract(1, reset, out=to_reset)
    to_reset *= own[2]
    to_reset *= by_state
    flowing, returned = np.zeros_like(state), np.empty((4, *state.shape), state.dtype)
    back = _apart(network.recurrent)[[2, 0, 1]].swapaxes(1, 2).copy()
    starts = anew.any(axis=1).tolist()
    for step in range(len(part) - 1, -1, -1):
        scaled = inputs[:, step]
        scaled *= flowing
        np.matmul(scaled[:3], back, out=returned[:3])
        np.multiply(flowing, update[step], out=returned[3])
        np.add.reduce(returned, axis=0, out=flowing)
        flowing += to_states[step]
        if starts[step]:
            flowing[anew[step]] = 0
    # Side by side, the first three belong to the state, the last three to the symbol.
    rows = np.concatenate(inputs.reshape(4, -1, units), axis=1)
    np.copyto(found.recurrent, np.roll(flat.T @ rows[:, : 3 * units], -units, axis=1))
    _sums_by_symbol(rows, symbols.ravel(), found.symbols)
    return found.weights(), state, loss / counted


def _adam_step(*arrays: np.ndarray, pace: np.float32) -> None:
    """Change the weights and the running means of the gradient and its square; the gradient is used up."""
    # A piece at a time, as each then stays in the processor's cache.
    for start in range(0, len(arrays[0]), PIECE):
        weights, gradient, mean, square = (array[start : start + PIECE] for array in arrays)
        mean += np.float32(0.1) * (gradient - mean)
        gradient *= gradient
        gradient -= square
        gradient *= np.float32(0.01)
        square += gradient
        np.sqrt(square, out=gradient)
        gradient += np.float32(1e-8)
        np.divide(mean, gradient, out=gradient)
        gradient *= pace
        weights -= gradient


def train(network: Network, tokens: list[np.ndarray], coding: np.ndarray, rate: float) -> Network:
    """The network after one pass over the texts, by truncated backpropagation with Adam steps."""
    if not tokens:
        return network
    most = max(TRAIN_LANES, min(LANES, sum(map(len, tokens)) // (WINDOW * UPDATES)))
    grid, fresh, lanes, sizes = _laid_out(tokens, most)
    # The weights are parts of one array, and so are the gradients, so that an update is a few operations.
    weights = np.concatenate(network.weights(), axis=None)
    gradient, mean, square = (np.zeros_like(weights) for _ in range(3))
    network, found = network.over(weights), network.over(gradient)
    state = np.zeros((len(lanes), network.recurrent.shape[0]), np.float32)
    for number, start in enumerate(range(0, len(grid), WINDOW), 1):
        going = int(np.searchsorted(-sizes, -start))
        part, anew = grid[start : start + WINDOW, :going], fresh[start : start + WINDOW, :going]
        filled = np.arange(start, start + len(part))[:, None] < sizes[:going]
        state = gradients(network, state[:going], part, anew, coding, filled, found)[1]
        pace = np.float32(rate * np.sqrt(1 - 0.99**number) / (1 - 0.9**number))
        _adam_step(weights, gradient, mean, square, pace=pace)
    return network
