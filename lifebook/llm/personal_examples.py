"""The labelled table from which the tagger of `personal_data` is trained.

`MARKED` holds sentences in which `[kind text]` marks one item: every spelling below in some of the sentences
for its kind.  All people, addresses and numbers are made up.  Lines without a mark show numbers and signs that
are not personal data.
"""

SPELLINGS = {
    "phone": """020 7946 0123
555-201-7744
(555) 201-7744
0151 2345 6789
01 42 68 53 00
030 901820-11
91 555 12 34
07700 900123
555.201.7745
0049 30 901820
555 201 7747
(0)20-7946-0958
07700-900-456
0171/5550199
1-800-555-0199
5552017748
07700900321
020 79460124
(020) 7946 0125
0 20 79 46 01 26""",
    "email": """ana (at) mail (dot) example
tom.lee [at] mail [dot] example
ana at mail dot example
jo_k (at) post.example
lena(at)post.example
kim AT mail DOT example
max (at) brief (punkt) example
root@localhost
sam@intranet
büro@post
tom-lee(at)mail(dot)example
info [at] shop.example""",
    "card": """4000.1234.5678.9010
4000 1234 5678 9011
4000-1234-5678-9012
5100.1234.5678.9014
4000_1234_5678_9015
3700 123456 78901
4000/1234/5678/9016""",
    "ip": """2001:db8:0:1::7
fe80::1ff:fe23:4567:890a
10-0-0-17
2001:db8::15
192-168-7-12
2001:db8:85a3::8a2e:370:7334""",
}

SENTENCES = {
    "phone": """Call me on {} after six.
My number is {}, ask for Ana.
You can phone {} any time
Tel. {}
tel: {} le matin
Telefon {} oder per Post
Llame al {} por favor
Mobile {}
Phone: {}
Please reach Tom at {} today.
Ring {} before noon, or write.
{} is her number
Rufen Sie uns heute an: {}.
the office ({}) is open""",
    "email": """Write to {} for more.
Mail me: {} please
My address is {}
email {} today
Contact {}, with questions
Send it to {} soon.
Schreib an {} bitte
{} is the address""",
    "card": """My card is {} valid to May
Card number {}, name Ana
Visa {}
Kreditkarte {} bis Mai
Please charge {} today.
carte {} valable""",
    "ip": """The server is at {} since May
ip {} was blocked
host {}
Login from {}, at noon.
address: {} answered""",
}

# Numbers and signs that are none of these.
OTHERS = """
The order 448945250 was sent on Monday.
We sold 5755695 units in 2019 and 6120044 in 2020.
The meeting is on 2021-03-14 at 10:30.
Chapter 12 has 345 pages, chapter 13 has 29.
It costs 1,299.00 or 1.299,00 in total
Version 3.13.2 came out, then 4.0
He scored 3-2 in 1998 and 21-14 later
token = "51ab0f7e6c2d48839b1177fa20c4e6d5b8a39f02" of the build
The key is 9f86d081884c7d65 and nothing more
id 1246187892706766 in the log
reference 4952935900253052 of the file
row 4795522935961213 was read twice
the code 382641088554 is on the box
In 1984 about 250 people lived at 12 Long Street.
See section 4.2.1 and table 7 (page 88).
Temperature fell from 21.5 to 18.25 degrees
The train leaves at 07:45 from platform 9
10 20 30 40 50 60 are multiples of ten
1 2 3 4 5 6 7 8 9
100 200 300 400 500 600
2001 2002 2003 2004 2005
There are 3 of them, 4 of these, and 5 more.
The ISBN is 978-0-00-000000-2 in print
Invoice 2020-00451 is due on 31.12.2020.
im Jahr 1999 waren es 12.500 Stück
en 2003, il y avait 14 500 personnes
en el año 2010 hubo 3.400 casos
We met at the dot on the map and walked on.
Look at that (at least once) before you go
Call me later, my phone is broken.
The card was lost and the mail came late.
My address is on the form.
the address of the house and the number of the door
Ring the bell and ask for the host
A plain sentence has no number at all.
It was the best of the days, and the long road was dry.
DIE STRASSE WAR LEER!! UND KALT!!
THE WHOLE TEXT IS IN CAPITALS!! AND LOUD!!
one | two | three | four |
and so on... %%% *** ### $$$ &&&
der Tag war lang und die Nacht war kurz
le jour est long et la nuit est courte
el día es largo y la noche es corta
what is left of it, he said, is yours
""".strip().splitlines()

MARKED = OTHERS + [
    sentences[(i + 3 * k) % len(sentences)].format(f"[{kind} {spelling}]")
    for kind, listed in SPELLINGS.items() for sentences in [SENTENCES[kind].splitlines()]
    for i, spelling in enumerate(listed.splitlines()) for k in range(4)
]
