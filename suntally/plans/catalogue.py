"""Registry of all plans, keyed by name."""

import inspect

from suntally.plans import analytics, ingest, models, reports, storage, streams

PLANS = {
    name: member
    for module in (streams, ingest, storage, reports, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
