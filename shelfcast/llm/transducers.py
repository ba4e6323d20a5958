"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Step = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A transition table: ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: Sequence[Sequence[tuple[int, int, float]]]

    @classmethod
    def tabulate(cls, step: Step, start: Hashable, n_symbols: int) -> "Transducer":
        """Build the transition table for all states reachable from `start` via `step`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in range(n_symbols):
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`, multiplying weights."""

        def step(states: tuple[int, int], symbol: int) -> tuple[Hashable, int, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.tabulate(step, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
