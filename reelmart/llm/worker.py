"""Python worker state shared between tasks. Spark reuses worker processes across an application's jobs."""

import ctypes
import gc
from collections.abc import Callable
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa

State = TypeVar("State")

_step_state: dict[str, object] = {}


def begin_step(step: str) -> None:
    """Set the current job step. If it changed, clear the previous step's state and release its memory."""
    if _step_state.get("step") == step:
        return
    _step_state.clear()
    _step_state["step"] = step
    release_memory()


def release_memory() -> None:
    """Release this process's unused memory to the operating system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # glibc retains freed pages until malloc_trim is called. Other allocators lack this function.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def get_or_create_state(factory: Callable[[], State]) -> State:
    """Return this worker's single shared object (e.g. a cache) for the current step, creating it if needed."""
    if "state" not in _step_state:
        _step_state["state"] = factory()
    return _step_state["state"]
