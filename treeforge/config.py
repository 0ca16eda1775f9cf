"""Column roles and defaults shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Role of each raw column in the transaction tables.
LABEL = "label"
CATEGORICAL = ("merchant", "channel")
NUMERIC = ("amount", "age", "days")

# Replacement text for categories that a model has not seen.
UNKNOWN = "__unknown"


@dataclass(frozen=True)
class ColumnRoles:
    """Which raw columns are the label, the categories and the numbers."""

    label: str = LABEL
    categorical: tuple[str, ...] = CATEGORICAL
    numeric: tuple[str, ...] = NUMERIC
    key: str = "txn_id"

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


TRANSACTIONS = ColumnRoles()


@dataclass(frozen=True)
class GbtSettings:
    """Settings of the MLlib gradient-boosted tree classifier."""

    max_depth: int = 4
    max_iter: int = 50
    step_size: float = 0.05
    seed: int = 42
    max_bins: int = 32
    min_instances_per_node: int = 1


@dataclass(frozen=True)
class BoostSettings:
    """Settings of the second-order (Newton) boosted tree trainer."""

    rounds: int = 100
    max_depth: int = 6
    eta: float = 0.3
    reg_lambda: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    max_cuts: int = 256
    base_score: float | None = None


@dataclass(frozen=True)
class Grid:
    """A Cartesian tuning grid; depth varies slowest and step fastest."""

    max_depth: tuple[int, ...] = (4, 6, 8)
    max_iter: tuple[int, ...] = (50, 100)
    step_size: tuple[float, ...] = (0.05, 0.1)

    def build(self) -> list[tuple[int, int, float]]:
        return [(d, n, s) for d in self.max_depth for n in self.max_iter for s in self.step_size]
