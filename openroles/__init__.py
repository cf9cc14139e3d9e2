"""openroles: Spark jobs for a job-posting digest service.

Captured board pages become clean board tables, open entry-level postings
are matched to keyword profiles, de-duplicated, checked against probes and
the send log, and picked per board; subscriptions are refreshed and
personalised digests are written to an outbox. Jobs live in
``openroles.plans.jobs``; ``python -m openroles <job>`` runs one by name.
"""
