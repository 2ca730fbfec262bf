"""DataFrame operators: cohorts, histories, events, profiles, reports."""
