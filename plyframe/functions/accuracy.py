"""Accuracy from engine evaluations, computed on each game's ply array.

The loss of a ply is ``abs(eval - previous eval of the same side) * 100``; the
side is fixed by the ply's position, and a side's first evaluated ply has no
loss. Accuracy is ``100 * exp(-mean loss / 100)`` rounded to two decimals.
Only the evaluations are read, and scoring a game needs no shuffle and no
per-ply table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyframe.functions.rounding import round_accuracy

def finite(x: Column) -> Column:
    """``x`` when it is a finite number, else null (NaN and infinities count as missing)."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def accuracy_score(mean_loss: Column) -> Column:
    """``100 * exp(-mean_loss / 100)`` to two decimals; null stays null."""
    return round_accuracy(F.lit(100.0) * F.exp(-mean_loss / F.lit(100.0)))


def known_evals(evals: Column) -> Column:
    """The plies with a finite evaluation, as ``(ply, eval)``; none for a null array.

    Most games have no evaluation at all, which is seen before anything is built.
    """
    plies = F.transform(evals, lambda e, i: F.struct(i.cast("int").alias("ply"), finite(e).alias("eval")))
    return F.when(F.exists(evals, lambda e: e.isNotNull()), F.filter(plies, lambda p: p["eval"].isNotNull())
                  ).otherwise(F.array().cast("array<struct<ply:int,eval:double>>"))


def of_side(known: Column, side: str) -> Column:
    return F.filter(known, lambda p: p["ply"] % 2 == (0 if side == "white" else 1))


def losses(own: Column) -> Column:
    """``(ply, eval, prev_eval, loss)`` for each evaluated ply of one side but the first."""
    later, earlier = F.slice(own, 2, F.size(own)), F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0)))
    return F.zip_with(later, earlier, lambda p, before: F.struct(
        p["ply"].alias("ply"), p["eval"].alias("eval"), before["eval"].alias("prev_eval"),
        (F.abs(p["eval"] - before["eval"]) * F.lit(100.0)).alias("loss")))


def running_series(lost: Column) -> Column:
    """The accuracy after each loss, from the prefix sums of the losses."""
    sums = F.aggregate(lost, F.array(F.lit(0.0)),
                       lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x["loss"]))
    return F.transform(F.slice(sums, 2, F.size(lost)), lambda s, i: accuracy_score(s / (i + 1)))


def accuracy_bin(x: Column) -> Column:
    """Clamp to [0, 100] and bin into 0..9, 100 landing in bin 9; null stays null."""
    clamped = F.when(x < 0, 0.0).when(x > 100, 100.0).otherwise(x)
    return F.when(x.isNotNull(), F.least(F.lit(9), F.floor(clamped / 10).cast("int")))
