"""Render findings for users and downstream systems as issues, JUnit reports, launches and run summary records."""
