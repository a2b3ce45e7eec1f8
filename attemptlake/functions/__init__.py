"""Column-level functions. Everything here returns a ``Column`` and stays in
the JVM except the two Arrow fallbacks in ``pyfallback``, which only receive the
rare rows the JVM-side paths cannot decide."""
