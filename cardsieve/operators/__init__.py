"""DataFrame operators: joins, cleaning, encoders, scalers, rankings and metrics."""
