"""Table cell jobs: filtering, styling, sorting, footer aggregates and type inference."""
