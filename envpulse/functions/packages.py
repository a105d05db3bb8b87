"""Package-name rules: top-level import names and environment spec lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from envpulse.functions.text import py_strip

# Top-level modules of Python 3.13's standard library; private ones are left out, as "_" names never count.
STDLIB_MODULES = frozenset("""
    abc antigravity argparse array ast asyncio atexit base64 bdb binascii bisect builtins bz2 cProfile
    calendar cmath cmd code codecs codeop collections colorsys compileall concurrent configparser
    contextlib contextvars copy copyreg csv ctypes curses dataclasses datetime dbm decimal difflib dis
    doctest email encodings ensurepip enum errno faulthandler fcntl filecmp fileinput fnmatch fractions
    ftplib functools gc genericpath getopt getpass gettext glob graphlib grp gzip hashlib heapq hmac
    html http idlelib imaplib importlib inspect io ipaddress itertools json keyword linecache locale
    logging lzma mailbox marshal math mimetypes mmap modulefinder msvcrt multiprocessing netrc nt ntpath
    nturl2path numbers opcode operator optparse os pathlib pdb pickle pickletools pkgutil platform
    plistlib poplib posix posixpath pprint profile pstats pty pwd py_compile pyclbr pydoc pydoc_data
    pyexpat queue quopri random re readline reprlib resource rlcompleter runpy sched secrets select
    selectors shelve shlex shutil signal site smtplib socket socketserver sqlite3 sre_compile
    sre_constants sre_parse ssl stat statistics string stringprep struct subprocess symtable sys
    sysconfig syslog tabnanny tarfile tempfile termios textwrap this threading time timeit tkinter token
    tokenize tomllib trace traceback tracemalloc tty turtle turtledemo types typing unicodedata unittest
    urllib uuid venv warnings wave weakref webbrowser winreg winsound wsgiref xml xmlrpc zipapp zipfile
    zipimport zlib zoneinfo
""".split())

# Modules that Python 3.11 shipped and later releases removed (PEP 594 and
# distutils).  Together with the list above they give the
# 3.11 standard library that the logged environments ran.
REMOVED_STDLIB_MODULES = frozenset(
    "aifc asynchat asyncore audioop cgi cgitb chunk crypt distutils imghdr imp lib2to3 "
    "mailcap msilib nis nntplib ossaudiodev pipes smtpd sndhdr spwd sunau telnetlib uu "
    "xdrlib".split()
)


def stdlib_module_names() -> frozenset[str]:
    """Standard-library top-level module names treated as non-packages."""
    return STDLIB_MODULES | REMOVED_STDLIB_MODULES


def top_level_candidate(raw: Column) -> Column:
    """A module name cut to its top-level part, or null when empty or ``_``-prefixed.

    The standard-library test is left to :func:`is_not_stdlib` so that it can
    run as a hash-set lookup on a plain column (inside array lambdas a long
    IN list would be compiled into one comparison per name).  Case is kept
    and nothing is stripped after the cut (``'ab . x'`` gives ``'ab '``).
    """
    top = F.substring_index(py_strip(raw), ".", 1)
    return F.when(raw.isNotNull() & (top != "") & ~top.startswith("_"), top)


def is_not_stdlib(name: Column, stdlib: frozenset[str] | None = None) -> Column:
    """True unless ``name`` is a standard-library module."""
    stdlib = stdlib_module_names() if stdlib is None else stdlib
    return ~name.isin(sorted(stdlib))


def top_level_name(raw: Column, stdlib: frozenset[str] | None = None) -> Column:
    """Normalise one imported module name to its top-level package, or null.

    Null when the element is null, empty after stripping, empty before its
    first dot, ``_``-prefixed or a standard-library module.
    """
    top = top_level_candidate(raw)
    return F.when(is_not_stdlib(top, stdlib), top)


def spec_name(line: Column) -> Column:
    """The package name of an environment-style spec line, or null.

    Cut at ``#`` and strip; drop one leading ``-`` and strip; skip empty
    lines and headers ending in ``:``; drop everything through the first
    ``::``; cut at the first of ``<>=!~`` or a space; strip; skip if empty.
    """
    text = py_strip(F.substring_index(line, "#", 1))
    text = F.when(text.startswith("-"), py_strip(F.substring(text, 2, 1 << 30))).otherwise(text)
    skip = (text == "") | text.endswith(":")
    text = F.when(F.instr(text, "::") > 0, F.regexp_replace(text, "^.*?::", "")).otherwise(text)
    name = py_strip(F.regexp_extract(text, "^[^<>=!~ ]*", 0))
    return F.when(~skip & (name != ""), name)
