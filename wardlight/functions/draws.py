"""SQL expressions for deterministic pseudo-random values.

Each value is a hash of a seed, a salt and the row's key columns. Unlike ``rand``, it does not depend on row
order or partitioning, so a task retried after an executor loss produces the same values.
"""

from __future__ import annotations

from wardlight.functions.sql import literal
from wardlight.schema import SEED


def random_key(salt: str, *key_cols: str, seed: int = SEED) -> str:
    """Return SQL for a uniform 64-bit integer. Distinct values of a single BIGINT key never collide."""
    return f"xxhash64({seed}, {literal(salt)}, {', '.join(key_cols)})"


def uniform(salt: str, *key_cols: str, seed: int = SEED) -> str:
    """Return SQL for a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_key(salt, *key_cols, seed=seed)}, 11) * {literal(2.0**-53)})"


def choice(num_options: str, salt: str, *key_cols: str, seed: int = SEED) -> str:
    """Return SQL for a random integer in [0, ``num_options``)."""
    return f"pmod({random_key(salt, *key_cols, seed=seed)}, {num_options})"
