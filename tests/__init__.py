import os

# A multithreaded OpenBLAS solve can hang in a process that has started Spark. Set this before numpy is imported.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
