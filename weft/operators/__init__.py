"""DataFrame operators: projections and conforming, unions and replication, summaries, user functions."""
