"""Given names by which persons are found in texts.

Names that are more often a place, a month or another word before a capital stand aside.
"""

FEMALE = """
Abigail Ada Adele Adriana Agnes Agnieszka Aisha Alexandra Alexis Alice Alicia Alina Alison Allison Amanda Amber Amelia Amélie Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anita Anja Anke Ann Anna Anne Annette Annie Antonia Antje Anya Ashley Astrid Aurélie Ava Ayşe
Barbara Beata Beatrice Beatriz Becky Bella Bernadette Beth Bettina Betty Beverly Bianca Birgit Birgitta Bonnie Brenda Brianna Bridget Brigitte Britta Brittany Camila Camille Candice Carla Carmen Carol Carolina Caroline Carolyn Carrie Caterina Catherine Cathy Cecilia Céline Chantal Charlotte Chelsea Cheryl Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara Claudia Colleen Concepción Connie Constance Corinna Cornelia Courtney Cristina Crystal Cynthia
Dagmar Daisy Dana Daniela Danielle Debbie Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorota Dorothea Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elizabeth Elke Ella Ellen Elsa Emilia Emilie Emily Emma Erica Erika Erin Esther Eva Eve Evelyn Ewa Fatima Fatma Felicia Fiona Franziska Françoise Frida Frieda Friederike
Gabriela Gabriele Gabriella Gail Geneviève Gertrud Gina Giovanna Gisela Giulia Gloria Grace Greta Gudrun Guadalupe Hanna Hannah Hannelore Heather Heidi Heike Helen Helena Helene Helga Hélène Hilda Hildegard Holly Ida Ilona Ilse Imani Ines Inés Inge Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Isla Ivana Jacqueline Jade Jamie Jana Jane Janet Janice Janina Jasmin Jasmine Jean Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Johanna Josefa Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta
Karen Karin Karla Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Khadija Kim Kimberly Kirsten Klara Kristen Kristin Kristina Kristine Lara Larissa Laura Lauren Laurence Lea Leah Leila Lena Leonie Leticia Lily Lina Linda Lindsay Lisa Liz Lois Lola Lorena Lori Lorraine Louise Lucia Lucía Lucie Lucille Lucy Luisa Luise Lydia Lynn
Magdalena Maggie Małgorzata Manon Manuela Margaret Margarita Margot Marguerite Maria María Mariana Marianne Marie Marilyn Marina Marion Marisol Marjorie Marlene Marta Martha Martina Mary Mathilde Maya Megan Melanie Melinda Melissa Mercedes Meredith Mia Michaela Michelle Mila Mildred Miranda Miriam Molly Monica Monika Monique Nadia Nadine Nadja Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noemi Nora Norma Olga Olivia Pamela Patricia Paula Pauline Peggy Penelope Petra Phyllis Pia Pilar Priya Rachel Ramona Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosalie Rosario Rose Rosemary Ruth
Sabine Sabrina Sally Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanne Suzanne Svenja Svetlana Sylvia Sylvie Tamara Tania Tanja Tara Tatiana Teresa Thérèse Theresa Tiffany Tina Tracy Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Veronica Verónica Veronika Véronique Victoria Viktoria Viola Vivian Wanda Wendy Wiebke Wilma Ximena Yasmin Yolanda Yvonne Zoe Zoé Zofia
Анастасия Ангелина Анна Антонина Валентина Валерия Вера Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
""".split()

MALE = """
Aaron Abdul Abdullah Abraham Adam Adrian Adrien Ahmad Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexei Alfred Alfredo Ali Allen Álvaro Amir Anders Andre André Andreas Andrei Andrés Andrew Andrzej Andy Ángel Anthony Antoine Anton Antonio António Armando Arnold Arthur Artur Arturo Axel Barry Bastian Ben Benedikt Benjamin Benoît Bernard Bernd Bernhard Bert Bill Billy Björn Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan
Caleb Calvin Cameron Carl Carlo Carlos Carsten Cedric Cédric César Charles Charlie Chris Christian Christof Christoph Christophe Christopher Clarence Claude Claudio Claus Clemens Clément Clifford Colin Connor Corey Cornelius Craig Curtis Cyril Damien Dan Daniel Danny Darren Dave David Dean Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dirk Dmitri Dominic Dominik Dominique Don Donald Douglas Duncan Dustin Dwight Dylan
Eberhard Eddie Edgar Eduardo Edward Edwin Egon Elias Elijah Emanuel Emil Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne Eugene Evan Fabian Fabio Felipe Felix Fernando Filip Florian Francesco Francis Francisco Franck François Frank Franz Fred Frédéric Frederick Frederik Friedrich Fritz Gabriel Garry Gary Gaspard Geoffrey Georg George Georges Gérard Gerald Gerard Gerardo Gerd Gerhard Gilbert Gilles Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregory Grzegorz Guido Guillaume Guillermo Günter Günther Gustav Gustavo Guy
Hamza Hannes Hans Harald Harold Harry Harvey Hassan Hector Héctor Heiko Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Holger Horst Howard Hubert Hugh Hugo Ian Ibrahim Ignacio Igor Ingo Isaac Ismail Ivan Iván Jack Jacob Jacques Jaime Jake Jakob Jakub James Jamal Jan Jared Jarosław Jason Javier Jay Jeff Jeffrey Jens Jeremy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim João Joaquín Jochen Joe Joel Joël Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge Jörg José Josef Joseph Josh Joshua Juan Jules Julian Julien Julio Jürgen Justin
Kai Karl Karsten Keith Ken Kenneth Kevin Khalid Klaus Konrad Konstantin Krzysztof Kurt Kyle Lance Lars Larry Laurent Lawrence Lee Leo Leon Leonard Leonardo Leopold Leroy Lewis Liam Lionel Lloyd Logan Lorenzo Lothar Louis Luc Luca Lucas Luigi Luis Lukas Luke Maciej Magnus Malcolm Manfred Manuel Marc Marcel Marcin Marco Marcos Marcus Marek Mario Marius Mark Marko Markus Martin Marvin Mateo Mathias Mathieu Mathis Matt Matteo Matthew Matthias Maurice Mauricio Max Maxime Maximilian Mehmet Melvin Michael Michał Michel Miguel Mike Mikhail Milan Mitchell Mohamed Mohammad Mohammed Moritz Muhammad Mustafa
Nathan Nathaniel Neil Niklas Nicholas Nick Nico Nicolas Nicolás Niels Nikolai Nikolaus Nils Noah Noel Norbert Norman Olaf Ole Oleg Oliver Olivier Omar Oscar Óscar Oskar Otto Pablo Paolo Pascal Patrice Patrick Paul Paulo Pavel Pawel Pedro Per Pete Peter Philip Philipp Philippe Phillip Pierre Piotr Quentin Rafael Rainer Ralf Ralph Ramón Randy Raphael Raphaël Raúl Raymond Reinhard Rémi René Ricardo Richard Rick Riccardo Robert Roberto Rodney Rodrigo Roger Roland Rolf Roman Ron Ronald Ronny Ross Roy Rubén Rudolf Rüdiger Russell Ryan
Salvador Sam Samuel Santiago Scott Sean Sebastian Sebastián Sébastien Serge Sergei Sergio Seth Shane Shaun Shawn Siegfried Simon Stan Stanisław Stanley Stefan Steffen Stephan Stéphane Stephen Steve Steven Stuart Sven Ted Terrence Terry Theo Theodor Theodore Thierry Thomas Thorsten Tim Timo Timothy Tobias Todd Tom Tomás Tomasz Tommy Tony Torsten Travis Trevor Tyler Udo Ulrich Uwe Vicente Victor Víctor Viktor Vincent Vladimir Volker Walter Warren Wayne Werner Wilfried Wilhelm William Willy Wojciech Wolfgang Xavier Yann Yannick Yusuf Yves Zachary
Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав
""".split()
