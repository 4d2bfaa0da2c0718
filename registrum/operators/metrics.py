"""Named measures sliced by named dimensions, as a semantic model answers them.

A model lists its measures, what further ones are derived from, and which
linked table holds each dimension.  A question names measures and dimensions;
the measures it needs and the links on the way to its dimensions follow from
the model, so nothing else is computed or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Derived:
    """A measure computed from others after aggregation."""

    needs: tuple[str, ...]
    combine: Callable[..., Column]


@dataclass(frozen=True)
class Link:
    """A table with at most one row per ``on``, joined to the rows or to another link first."""

    rows: DataFrame
    on: str
    through: str | None = None


@dataclass(frozen=True)
class Dimension:
    """A column or expression, over the model's rows or over a linked table; ``missing`` stands for no value."""

    value: Column | str
    link: str | None = None
    missing: str | None = None


@dataclass(frozen=True)
class SemanticModel:
    """Measures and dimensions over one table of rows and the tables linked to it."""

    rows: DataFrame
    measures: dict[str, Column]
    dimensions: dict[str, Dimension]
    derived: dict[str, Derived] = field(default_factory=dict)
    links: dict[str, Link] = field(default_factory=dict)


def _in_order(names: Sequence[str], needs: Callable[[str], Sequence[str]], kind: str) -> list[str]:
    """``names`` and all they need, each after what it needs."""
    done: list[str] = []

    def visit(name: str, above: tuple[str, ...]) -> None:
        if name in above:
            raise ValueError(f"{kind} {name} needs itself")
        if name not in done:
            for other in needs(name):
                visit(other, (*above, name))
            done.append(name)

    for name in names:
        visit(name, ())
    return done


def metrics(model: SemanticModel, measures: Sequence[str], dimensions: Sequence[str],
            where: dict[str, object] | None = None) -> DataFrame:
    """One row per combination of the ``dimensions`` present, with the ``measures``.

    ``where`` gives values of dimensions, asked for or not, that rows must have.
    They are filtered before anything is counted, so filtering a dimension
    equals computing on the filtered rows.
    """
    unknown = [x for x in measures if x not in model.measures and x not in model.derived]
    used = [*dimensions, *(where or {})]
    unknown += [x for x in used if x not in model.dimensions]
    if unknown:
        raise ValueError(f"the model has no {', '.join(unknown)}")
    order = _in_order(measures, lambda x: model.derived[x].needs if x in model.derived else (), "measure")
    links = _in_order(list(dict.fromkeys(model.dimensions[d].link for d in used if model.dimensions[d].link)),
                      lambda x: [model.links[x].through] if model.links[x].through else [], "link")
    rows = model.rows
    for name in links:
        rows = rows.join(model.links[name].rows, model.links[name].on, "left")

    def value(name: str) -> Column:
        dimension = model.dimensions[name]
        own = F.col(dimension.value) if isinstance(dimension.value, str) else dimension.value
        return own if dimension.missing is None else F.coalesce(own, F.lit(dimension.missing))

    for name, wanted in (where or {}).items():
        rows = rows.filter(value(name).eqNullSafe(F.lit(wanted)))
    found = rows.groupBy(*[value(d).alias(d) for d in dimensions]).agg(
        *[model.measures[m].alias(m) for m in order if m in model.measures])
    for name in order:
        if name in model.derived:
            found = found.withColumn(name, model.derived[name].combine(*map(F.col, model.derived[name].needs)))
    return found.select(*dimensions, *measures)
