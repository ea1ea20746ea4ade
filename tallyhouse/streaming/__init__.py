"""Streaming jobs that update tables as files arrive.

No job uses a watermark: corrections arrive weeks late and device clocks can be years ahead, so a
watermark would silently drop valid rows. Each table converges to the same result regardless of arrival
order, micro-batch boundaries and restarts.
"""
