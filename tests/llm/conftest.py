from hypothesis import settings

# Generate the same examples on every run so that failures are reproducible.
settings.register_profile("repeatable", derandomize=True, deadline=None)
settings.load_profile("repeatable")
