"""Find a job function of panelcast.plans by its name."""

import importlib
import pkgutil

import panelcast.plans


def find_job(name: str):
    for mod in pkgutil.iter_modules(panelcast.plans.__path__):
        m = importlib.import_module(f"panelcast.plans.{mod.name}")
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
