"""Finite-difference gradient checks for loss functions."""

import numpy as np
import pytest


def assert_gradient(loss_fn, params, indices):
    gradient = loss_fn(params)[1]
    for index in indices:
        step = np.zeros(len(params))
        step[index] = 1e-5
        numerical_gradient = (
            loss_fn(params + step)[0] - loss_fn(params - step)[0]
        ) / 2e-5
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)
