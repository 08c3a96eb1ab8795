"""Load row functions by name at launch, so that they can be deployed separately from the job."""

from __future__ import annotations

import logging
import pkgutil
from dataclasses import dataclass
from typing import Any

from pyspark import cloudpickle

from reviewdock.functions.base import ColumnFunction, PythonFunction, RowFunction
from reviewdock.functions.sentiment import Sentiment

log = logging.getLogger(__name__)

BUILT_IN = {"sentiment": Sentiment}


class InvalidRowFunctionError(TypeError):
    """Raised when a name resolves to an object that is not a row function."""


@dataclass
class _LazyWorkerFunction(PythonFunction):
    """Loads, instantiates and sets up a Python function in each task, never on the driver.

    The factory stays pickled until `setup`, so an import error on an executor is also handled as a
    setup failure.
    """

    name: str
    pickled_builder: bytes
    is_optional: bool

    def __repr__(self) -> str:
        return f"Row function {self.name!r}"

    def setup(self) -> None:
        function = cloudpickle.loads(self.pickled_builder)()
        function.setup()
        self.apply = function.apply


def load_function(
    name: str | None, *, strict: bool = False, allow_import: bool = True, **options: Any
) -> RowFunction | None:
    """Load a row function by name, or return None if rows should pass through unchanged.

    Returns None for a missing or blank name. If loading fails, logs the error and also returns
    None: labels can be backfilled later, whereas a job that fails to start builds up a backlog.
    Python functions are instantiated and set up on the executors, and each task uses the same
    fallback if that fails.

    Args:
        name: A built-in name, or the dotted path of a row function or its class in a module
            distributed with `--py-files`.
        strict: Raise the error instead of passing rows through.
        allow_import: If false, only built-in names are resolved. Disable this for untrusted names,
            since importing a module executes its code.
        options: Keyword arguments for the row function's constructor.

    Raises:
        InvalidRowFunctionError: The name resolves to something other than a row function. Raised
            regardless of `strict`.
    """
    if name is None or not name.strip():
        return None
    try:
        return _build_function(
            name, _resolve_function(name, allow_import), options, strict
        )
    except InvalidRowFunctionError:
        raise
    except Exception as error:
        if strict:
            raise
        log.error(
            "Row function %r could not be loaded, so rows pass through: %r", name, error
        )
        return None


def _resolve_function(name: str, allow_import: bool) -> object:
    if name in BUILT_IN:
        return BUILT_IN[name]
    if allow_import and "." in name:
        return pkgutil.resolve_name(name)
    raise LookupError(f"the built-in row functions are {sorted(BUILT_IN)}")


def _build_function(
    name: str, obj: object, options: dict[str, Any], strict: bool
) -> RowFunction:
    is_class = isinstance(obj, type)
    function_cls = obj if is_class else type(obj)

    def build() -> RowFunction:
        return obj(**options) if is_class else obj

    if issubclass(function_cls, PythonFunction):
        return _LazyWorkerFunction(
            name, cloudpickle.dumps(build), is_optional=not strict
        )
    if issubclass(function_cls, ColumnFunction):
        return build()
    raise InvalidRowFunctionError(
        f"{name} is neither a ColumnFunction nor a PythonFunction: {obj!r}"
    )
