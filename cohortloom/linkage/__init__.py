"""Record linkage for subjects that appear under multiple ids.

The import matches ids exactly, so records with a mistyped id are dropped and a subject registered
under two ids is counted twice. ``orphans`` relinks the mistyped ids, and ``registrations`` detects
the duplicate registrations.
"""
