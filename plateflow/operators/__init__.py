"""DataFrame-to-DataFrame analyses over decoded readings and the result tables.

Every function here is lazy and works on batch frames; those without ordering or ranking also work on
streaming frames.
"""
