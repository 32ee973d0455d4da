"""Readers of the play log, the battle-server log, sheets and published results."""
