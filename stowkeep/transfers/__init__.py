"""Run copy, restore and download plans on the executors, and log every attempt."""
