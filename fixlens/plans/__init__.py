"""Dataset plans: the bug-fix dataset, its three logs, audits and analyses,
each one lazy DataFrame plan over all projects."""
