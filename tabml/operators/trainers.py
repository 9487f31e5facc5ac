"""Update rules for linear-logistic training on top of batched gradient passes.

All trainers minimise mean cross-entropy plus λ‖w‖² (every weight penalised,
the bias included) and report the unpenalised, unweighted loss at the weights
they return.  ``train_models`` runs any number of models side by side —
folds, grid cells, candidates — each with its own λ, rate, step count,
optimizer, schedule, class weighting and holdout group, in one pass per step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from tabml.operators.gradient import GradientData, PassResult

ADAM_B1, ADAM_B2, ADAM_EPS = 0.9, 0.999, 1e-8
SCHEDULES = ("none", "cosine", "exponential")
OPTIMIZERS = ("gd", "adam")


def scheduled_rate(schedule: str, gamma: float, t: int, total: int, decay: float = 0.99) -> float:
    """Learning rate at zero-based step t of ``total``."""
    if schedule == "none":
        return gamma
    if schedule == "cosine":
        return 0.5 * gamma * (1.0 + math.cos(math.pi * t / max(1, total)))
    if schedule == "exponential":
        return gamma * decay**t
    raise ValueError(f"unknown schedule {schedule!r}")


@dataclass(frozen=True)
class ModelSpec:
    """One model to train: penalty, base rate, steps, update rule and rows."""

    lam: float
    gamma: float
    steps: int
    optimizer: str = "gd"
    schedule: str = "none"
    balanced: bool = False
    holdout: int = -1
    rates: tuple[float, ...] | None = None  # explicit per-step rates, overriding the schedule

    def __post_init__(self):
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(f"unknown optimizer {self.optimizer!r}")
        if self.schedule not in SCHEDULES:
            raise ValueError(f"unknown schedule {self.schedule!r}")

    def rate(self, t: int) -> float:
        if self.rates is not None:
            return self.rates[min(t, len(self.rates) - 1)]
        return scheduled_rate(self.schedule, self.gamma, t, self.steps)


@dataclass(frozen=True)
class EarlyStop:
    """Watch validation loss from step ``warmup + 1``; stop after ``patience``
    steps in a row without a gain above ``min_delta`` and restore the best."""

    patience: int = 15
    warmup: int = 150
    min_delta: float = 0.01


@dataclass
class TrainResult:
    weights: np.ndarray                      # (D, M) returned weights
    final: PassResult                        # sums at the returned weights
    steps: np.ndarray                        # steps run per model
    history: list[dict] = field(default_factory=list)
    stopped: np.ndarray | None = None
    stop_step: np.ndarray | None = None
    best_val_loss: np.ndarray | None = None


def train_models(
    data: GradientData,
    specs: list[ModelSpec],
    early_stop: EarlyStop | None = None,
    track: bool = False,
    on_step: Callable[[int, np.ndarray, PassResult], None] | None = None,
    initial: np.ndarray | None = None,
) -> TrainResult:
    """Train every spec from zero weights (or ``initial``, D or D×M); one gradient pass per step, plus one.

    The pass after step t gives both the metrics at the updated weights and the
    gradient for step t + 1.  With ``track``, one history row per step holds the
    train and validation losses, rates and penalised gradient norms of all models.
    """
    d, m = len(data.features), len(specs)
    lam = np.array([s.lam for s in specs])
    holdout = np.array([s.holdout for s in specs])
    balanced = np.array([s.balanced for s in specs])
    adam = np.array([s.optimizer == "adam" for s in specs])
    limit = np.array([s.steps for s in specs])
    w = np.zeros((d, m))
    if initial is not None:
        w = w + np.asarray(initial, dtype=float).reshape(d, -1)
    mom = np.zeros((d, m))
    vel = np.zeros((d, m))
    active = limit > 0
    steps = np.zeros(m, dtype=int)
    history: list[dict] = []
    best_loss = np.full(m, np.inf)
    best_w = w.copy()
    wait = np.zeros(m, dtype=int)
    stopped = np.zeros(m, dtype=bool)
    stop_step = np.zeros(m, dtype=int)

    # Loss sums cost two logarithms and a softplus per row and model; they are only
    # computed on passes whose losses are read.
    every_loss = track or early_stop is not None or on_step is not None
    res = data.run(w, holdout, losses=every_loss or not active.any())
    t = 0
    while active.any():
        t += 1
        g = res.gradient(w, lam, balanced)
        rates = np.array([s.rate(t - 1) for s in specs])
        mom = np.where(adam[None, :], ADAM_B1 * mom + (1 - ADAM_B1) * g, mom)
        vel = np.where(adam[None, :], ADAM_B2 * vel + (1 - ADAM_B2) * g * g, vel)
        mhat = mom / (1 - ADAM_B1**t)
        vhat = vel / (1 - ADAM_B2**t)
        step = np.where(adam[None, :], mhat / (np.sqrt(vhat) + ADAM_EPS), g)
        w = np.where(active[None, :], w - rates[None, :] * step, w)
        steps = steps + active
        last = not (active & (steps < limit)).any()
        res = data.run(w, holdout, losses=every_loss or last)
        if track:
            gn = np.linalg.norm(res.gradient(w, lam, balanced), axis=0)
            history.append({"step": t, "rates": rates, "train_loss": res.train_loss(),
                            "val_loss": res.val_loss(), "grad_norm": gn, "sums": res.s})
        if on_step is not None:
            on_step(t, w, res)
        if early_stop is not None and t > early_stop.warmup:
            vl = res.val_loss()
            better = active & (vl + early_stop.min_delta < best_loss)
            best_loss = np.where(better, vl, best_loss)
            best_w = np.where(better[None, :], w, best_w)
            wait = np.where(better, 0, wait + active)
            hit = active & ~better & (wait >= early_stop.patience)
            stopped |= hit
            stop_step = np.where(hit, t, stop_step)
            active &= ~hit
        active &= steps < limit
    if early_stop is not None and stopped.any():
        w = np.where(stopped[None, :], best_w, w)
        res = data.run(w, holdout)
    stop_step = np.where(stopped, stop_step, steps)
    return TrainResult(w, res, steps, history, stopped, stop_step,
                       np.where(np.isfinite(best_loss), best_loss, res.val_loss()))


def probe_curvature(data: GradientData, lam: float, length: float = 1e-3, seed: int = 42) -> float:
    """‖∇f(v) − ∇f(0)‖ / ‖v‖ for a random short v: a first curvature for the accelerated trainer.

    Both gradients come from one pass.  The figure never exceeds the largest curvature by more
    than rounding, so a first step of its inverse may be too long; the trainer then raises it.
    """
    v = np.random.default_rng(seed).normal(size=len(data.features))
    v *= length / np.linalg.norm(v)
    w = np.column_stack([np.zeros_like(v), v])
    g = data.run(w, np.array([-1, -1]), losses=False).gradient(w, np.array([lam, lam]))
    return max(float(np.linalg.norm(g[:, 1] - g[:, 0])) / length, 1e-10)


@dataclass
class AcceleratedRuns:
    weights: np.ndarray  # (D, M)
    final: PassResult    # sums at the returned weights
    steps: np.ndarray
    history: list[dict]  # per step, arrays over the models


def train_accelerated_models(
    data: GradientData,
    lam: float,
    holdout: np.ndarray,
    used: np.ndarray | None = None,
    max_steps: int = 400,
    tol: float = 1e-8,
    l_max: float = 1e8,
    l_init: float = 1.0,
) -> AcceleratedRuns:
    """Nesterov descent that estimates its step size 1/L from gradient changes, for M models side by side.

    x = y = 0, L = m = ``l_init``.  Each step: clip L to [1e-10, L_max];
    x' = y − ∇f(y)/L; α = clip((√L − √m)/(√L + √m), 0, 0.999);
    y' = x' + α(x' − x); the secant c = ‖∇f(y') − ∇f(y)‖/‖y' − y‖ raises L
    and lowers m; a model stops once ‖∇f(y')‖ < tol.  Returns x.

    ``holdout`` is each model's left-out group; ``used`` (D×M) marks the features
    each model may use, the weights of the others stay 0.
    """
    holdout = np.asarray(holdout)
    lams = np.full(len(holdout), lam)
    x = np.zeros((len(data.features), len(holdout)))
    used = np.ones_like(x) if used is None else np.asarray(used, dtype=float)

    def gradient(w: np.ndarray) -> np.ndarray:
        return data.run(w, holdout, losses=False).gradient(w, lams) * used

    y, gy = x, gradient(x)
    big_l = small_m = np.full(len(holdout), float(l_init))
    live = np.ones(len(holdout), dtype=bool)
    steps = np.zeros(len(holdout), dtype=int)
    history: list[dict] = []
    while live.any() and len(history) < max_steps:
        big_l = np.clip(big_l, 1e-10, l_max)
        sl, sm = np.sqrt(big_l), np.sqrt(small_m)
        alpha = np.clip((sl - sm) / (sl + sm), 0.0, 0.999)
        x_new = np.where(live, y - gy / big_l, x)
        y_new = np.where(live, x_new + alpha * (x_new - x), y)
        gy_new = gradient(y_new)
        dist = np.linalg.norm(y_new - y, axis=0)
        moved = dist > 1e-12
        c = np.where(moved, np.linalg.norm(gy_new - gy, axis=0) / np.where(moved, dist, 1.0), 0.0)
        big_l = np.maximum(big_l, c)
        small_m = np.where(c > 1e-12, np.minimum(small_m, c), small_m)
        x, y, gy = x_new, y_new, gy_new
        steps = steps + live
        norm = np.linalg.norm(gy, axis=0)
        history.append({"grad_norm": norm, "L": big_l, "m": small_m, "momentum": alpha})
        live = live & (norm >= tol)
    return AcceleratedRuns(x, data.run(x, holdout), steps, history)


@dataclass
class AcceleratedResult:
    weights: np.ndarray
    loss: float
    steps: int
    curvature: list[float]
    history: list[dict]


def train_accelerated(data: GradientData, lam: float, max_steps: int = 400, tol: float = 1e-8,
                      l_max: float = 1e8, l_init: float = 1.0, holdout: int = -1) -> AcceleratedResult:
    """One model of ``train_accelerated_models`` on all features."""
    runs = train_accelerated_models(data, lam, np.array([holdout]), None, max_steps, tol, l_max, l_init)
    history = [{"step": i + 1} | {k: float(v[0]) for k, v in h.items()} for i, h in enumerate(runs.history)]
    return AcceleratedResult(runs.weights[:, 0], float(runs.final.train_loss()[0]), int(runs.steps[0]),
                             [h["L"] for h in history], history)
