"""Named billing jobs: each reads a billing folder and returns its result."""
