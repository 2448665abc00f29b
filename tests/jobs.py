"""Lookup of a job function by query name across the plan modules."""

from settlekit.plans import audit_jobs, charge_jobs, content_jobs, ingest_jobs, ledger_jobs, recon_jobs, tenant_jobs

MODULES = (recon_jobs, audit_jobs, charge_jobs, content_jobs, ledger_jobs, tenant_jobs, ingest_jobs)


def job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
