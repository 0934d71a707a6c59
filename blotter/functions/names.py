"""Column-name normalisation: every space becomes an underscore."""

from __future__ import annotations

from collections.abc import Iterable


def normalize_name(name: str) -> str:
    """Replace each space with ``_`` and change nothing else."""
    return name.replace(" ", "_")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalise a list of names, refusing two that end up equal."""
    names = list(names)
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        key = new
        if key in seen:
            raise ValueError(
                f"column names {seen[key]!r} and {original!r} both normalise to {new!r}"
            )
        seen[key] = original
    return out
