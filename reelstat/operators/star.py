"""One build of the three star-schema tables, shared by every downstream result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelstat.operators import model


@dataclass(frozen=True)
class StarSchema:
    """The media dimension, visitor dimension and engagement fact of one build."""

    dim_media: DataFrame
    dim_visitor: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_media": self.dim_media,
            "dim_visitor": self.dim_visitor,
            "fact_media_engagement": self.fact,
        }


def build_star_schema(events: DataFrame, snapshots: DataFrame) -> StarSchema:
    """Lazily define the three tables from landed events and snapshots."""
    typed = model.typed_events(events)
    return StarSchema(
        dim_media=model.dim_media(snapshots),
        dim_visitor=model.dim_visitor_from_typed(typed),
        fact=model.fact_from_typed(typed),
    )
